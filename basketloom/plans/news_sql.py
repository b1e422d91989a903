"""DuckDB reference SQL for the non-iterative news queries."""

PARSE_LABELED_NEWS = """
SELECT doc_id, string_split(sentence, '##@@##')[1] AS body, string_split(sentence, '##@@##')[2] AS label,
       string_split(body, ' ') AS tokens
FROM news_labeled
"""

_BODIES = f"(SELECT * FROM ({PARSE_LABELED_NEWS}) WHERE body IS NOT NULL)"
_RAW = "(SELECT doc_id, sentence AS body FROM news_raw)"
_LABELED = f"labeled AS (SELECT * FROM ({PARSE_LABELED_NEWS}) WHERE label <> '')"


def _runs(documents: str) -> str:
    return rf"""(
        SELECT doc_id, run_no, run, regexp_matches(run, '^\p{{Han}}') AS is_han
        FROM (SELECT doc_id, unnest(runs) AS run, generate_subscripts(runs, 1) AS run_no
              FROM (SELECT doc_id, regexp_extract_all(
                        regexp_replace(body, '(\p{{Han}}+)', ' \1 ', 'g'), '[\p{{Han}}\p{{L}}\p{{Nd}}]+') AS runs
                    FROM {documents})))"""


def _terms(documents: str, max_term_length: str, term_predicate: str) -> str:
    return f"""(
        WITH runs AS {_runs(documents)},
        starts AS (SELECT *, unnest(range(1, length(run))) AS start FROM runs WHERE is_han),
        pieces AS (SELECT *, unnest(range(2, least({max_term_length}, length(run) - start + 1) + 1)) AS size FROM starts)
        SELECT doc_id, run_no, start, substr(run, start, size) AS term FROM pieces WHERE {term_predicate}
        UNION ALL SELECT doc_id, run_no, 1, run FROM runs WHERE NOT is_han AND length(run) >= 2)"""


def _dictionary_terms(documents: str) -> str:
    term_predicate = "substr(run, start, size) IN (SELECT term FROM seg_dictionary)"
    return _terms(
        documents, "(SELECT max(length(term)) FROM seg_dictionary)", term_predicate
    )


LIMIT_CORPUS = "SELECT doc_id, sentence FROM news_labeled ORDER BY doc_id LIMIT 300"

INDEX_LABELS = f"""
WITH {_LABELED}
SELECT label, count(*) AS doc_cnt, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS INT) AS label_index
FROM labeled GROUP BY label
"""

SEGMENT_NEWS = f"""
SELECT doc_id, coalesce(string_agg(term, '/' ORDER BY run_no, start, length(term)), '') AS seg,
       CAST(count(term) AS INT) AS term_count
FROM news_raw LEFT JOIN {_dictionary_terms(_RAW)} USING (doc_id) GROUP BY doc_id
"""

SEGMENT_TEXT_COLUMN = f"""
SELECT received_at, line_text, coalesce(seg, '') AS seg
FROM text_lines LEFT JOIN (
    SELECT doc_id AS line_text, string_agg(term, '/' ORDER BY run_no, start, length(term)) AS seg
    FROM {_dictionary_terms('(SELECT DISTINCT line_text AS doc_id, line_text AS body FROM text_lines)')}
    GROUP BY doc_id) USING (line_text)
"""

SEGMENT_NEWS_BIGRAMS = f"""
SELECT doc_id, coalesce(list(term ORDER BY run_no, start) FILTER (term IS NOT NULL), []) AS seg
FROM news_raw LEFT JOIN {_terms(_RAW, '2', 'true')} USING (doc_id) GROUP BY doc_id
"""

_WEIGHTS = f"""counts AS (SELECT doc_id, term, count(*) AS tf FROM {_dictionary_terms(_BODIES)} GROUP BY 1, 2),
vocabulary AS (
    SELECT term, CAST(sum(tf) AS BIGINT) AS term_cnt, count(*) AS doc_freq,
           CASE WHEN doc_freq < 2 THEN 0
                ELSE ln(((SELECT count(sentence) FROM news_labeled) + 1) / (doc_freq + 1)) END AS idf
    FROM counts GROUP BY term)"""

NEWS_VOCABULARY = f"WITH {_WEIGHTS} SELECT * FROM vocabulary"

NEWS_TF_IDF = f"WITH {_WEIGHTS} SELECT doc_id, term, tf, tf * idf AS tf_idf FROM counts JOIN vocabulary USING (term)"

RAW_NEWS_TF_IDF = f"""
WITH {_WEIGHTS}
SELECT doc_id, term, sum(idf) AS tf_idf FROM {_dictionary_terms(_RAW)} JOIN vocabulary USING (term) GROUP BY 1, 2
"""


def _fixed_split(value_expr: str) -> str:
    return f"""{_LABELED},
token_counts AS (
    SELECT doc_id, label, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS doc_freq
    FROM (SELECT doc_id, label, unnest(tokens) AS term FROM labeled) GROUP BY doc_id, label, term),
train_documents AS (SELECT * FROM labeled WHERE doc_id % 5 <> 0),
test_documents AS (SELECT doc_id, label FROM labeled WHERE doc_id % 5 = 0),
train AS (SELECT label, term, {value_expr} AS value FROM token_counts WHERE doc_id % 5 <> 0),
test AS (SELECT doc_id, term, {value_expr} AS value FROM token_counts WHERE doc_id % 5 = 0)"""


# Dense model: one row per (label, training term) pair.
_MODEL = """labels AS (
    SELECT label, count(*) AS doc_cnt, ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS log_prior
    FROM train_documents GROUP BY label),
model AS (
    SELECT label, term, log_prior, coalesce(seen, 0) AS amount, (amount + 1) / (doc_cnt + 2) AS presence,
           -ln(sum(coalesce(seen, 0) + 1) OVER (PARTITION BY label)) AS log_unseen
    FROM (SELECT term, unnest((SELECT list(label) FROM labels)) AS label FROM (SELECT DISTINCT term FROM train))
    JOIN labels USING (label)
    LEFT JOIN (SELECT label, term, sum(value) AS seen FROM train GROUP BY 1, 2) USING (label, term))"""


def _predictions(
    dataset_ctes: str, term_score_expr: str, base_score_expr: str = "0"
) -> str:
    return f"""
WITH {dataset_ctes}, {_MODEL},
bases AS (SELECT label AS pre_label, sum({base_score_expr}) AS base FROM model GROUP BY 1),
sums AS (SELECT doc_id, label AS pre_label, sum({term_score_expr}) AS total FROM test JOIN model USING (term) GROUP BY 1, 2),
scores AS (
    SELECT d.*, log_prior + coalesce(base, 0) + coalesce(total, 0) AS raw_pred
    FROM (SELECT *, unnest((SELECT list(label) FROM labels)) AS pre_label FROM test_documents) d
    JOIN labels ON labels.label = d.pre_label
    LEFT JOIN bases USING (pre_label) LEFT JOIN sums USING (doc_id, pre_label)),
odds AS (SELECT *, exp(raw_pred - max(raw_pred) OVER (PARTITION BY doc_id)) AS odds FROM scores)
SELECT * EXCLUDE (odds), odds / sum(odds) OVER (PARTITION BY doc_id) AS prob FROM odds
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(raw_pred, 9) DESC, pre_label) = 1
"""


_MULTINOMIAL = "value * (ln(amount + 1) + log_unseen)"
_TF_IDF = "CASE WHEN doc_freq < 2 THEN 0 ELSE tf * ln(((SELECT count(*) FROM labeled) + 1) / (doc_freq + 1)) END"

NAIVE_BAYES_PARAMETERS = f"""
WITH {_fixed_split('tf')}, {_MODEL}
SELECT label, term AS token, CAST(amount AS BIGINT) AS token_cnt, ln(amount + 1) + log_unseen AS log_likelihood,
       log_unseen, log_prior
FROM model WHERE amount > 0
"""

NAIVE_BAYES_PREDICTIONS = _predictions(_fixed_split("tf"), _MULTINOMIAL)

CLASSIFY_NEWS_TF_IDF = _predictions(_fixed_split(_TF_IDF), _MULTINOMIAL)

CLASSIFY_NEWS_BERNOULLI = _predictions(
    _fixed_split("1"), "ln(presence) - ln(1 - presence)", "ln(1 - presence)"
)

_SEGMENTED = f"""{_LABELED},
train_documents AS (SELECT * FROM labeled),
test_documents AS (SELECT doc_id FROM news_raw),
train AS (SELECT label, term, 1 AS value FROM {_dictionary_terms('labeled')} JOIN labeled USING (doc_id)),
test AS (SELECT doc_id, term, 1 AS value FROM {_dictionary_terms(_RAW)})"""

LABEL_RAW_NEWS = (
    f"SELECT doc_id, pre_label, prob FROM ({_predictions(_SEGMENTED, _MULTINOMIAL)})"
)

_LINES = f"""{_LABELED},
train_documents AS (SELECT * FROM labeled WHERE doc_id % 5 <> 0),
train AS (SELECT label, unnest(tokens) AS term, 1 AS value FROM train_documents),
test AS (
    SELECT line_text AS doc_id, unnest(string_split(line_text, ' ')) AS term, 1 AS value
    FROM (SELECT DISTINCT line_text FROM text_lines)),
test_documents AS (SELECT DISTINCT doc_id FROM test WHERE term <> '' AND term IN (SELECT term FROM train))"""

LINE_SECTIONS = (
    f"SELECT doc_id AS line_text, pre_label FROM ({_predictions(_LINES, _MULTINOMIAL)})"
)

CLASSIFICATION_CONFUSION = f"""
SELECT label, pre_label, count(*) AS doc_cnt, count(*) / sum(count(*)) OVER (PARTITION BY label) AS label_share
FROM ({NAIVE_BAYES_PREDICTIONS}) GROUP BY label, pre_label
"""

CLASSIFICATION_METRICS = f"""
WITH predictions AS ({NAIVE_BAYES_PREDICTIONS}),
per_label AS (
    SELECT count(*) AS actual, count(*) FILTER (label = pre_label) AS correct,
           coalesce(correct / nullif((SELECT count(*) FROM predictions WHERE pre_label = p.label), 0), 0) AS prec,
           correct / actual AS recall
    FROM predictions p GROUP BY label)
SELECT unnest(['accuracy', 'weighted_precision', 'weighted_recall', 'f1']) AS metric,
       unnest([sum(correct), sum(actual * prec), sum(actual * recall),
               sum(actual * coalesce(2 * prec * recall / nullif(prec + recall, 0), 0))]) / sum(actual) AS metric_value
FROM per_label
"""
