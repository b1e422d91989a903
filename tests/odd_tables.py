"""A small dataset of edge-case rows. All data, including the corrupt messages, is synthetic."""

import json
import random

from tests.support import at

NAN, INFINITY = float("nan"), float("inf")
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
COMBINING_ACCENT = "\N{COMBINING ACUTE ACCENT}"


def make_edge_case_rows():
    """Return the edge-case rows for every table, keyed by table name."""
    rng = random.Random(7)
    orders, priors, trains = _make_basket_rows(rng)
    return {
        "ratings": _ratings(rng),
        "rating_file": list(enumerate(RATING_LINES, 1)),
        "basket_orders": orders,
        "priors": priors,
        "trains": trains,
        "news_labeled": _make_labeled_news_rows(rng),
        "news_raw": list(enumerate(RAW_NEWS, -2)),
        "seg_dictionary": DICTIONARY,
        "text_lines": [
            (at(index * 0.7 + 55), line) for index, line in enumerate(LINES * 2)
        ]
        + [(at(55), LINES[0])],
        "order_messages": _make_message_rows(rng),
        "offset_commits": COMMITS,
    }


def _ratings(rng):
    user_ids = [196, 721, -3, 2**40, *range(1, 25)]
    rows = [
        (
            rng.choice(user_ids),
            rng.randrange(70),
            rng.choice([-2.0, 0.0, 1.0, 2.5, 4.0, 5.0]),
            at(rng.randrange(4)),
        )
        for _ in range(300)
    ]
    rows += [(user_id, 0, 3.0, at(user_id % 3 or None)) for user_id in range(100, 170)]
    rows += [
        (196, 1, 2.0, at(9)),
        (196, 1, 4.0, at(9)),
        (196, 1, 5.0, None),
        (196, 1, NAN, at(99)),
    ]
    rows += [(721, 1, 3.0, None)]
    rows += [
        (None, 1, 1.0, at(0)),
        (196, None, 1.0, at(0)),
        (196, 2, None, None),
        (5, 5, INFINITY, at(50)),
    ]
    rows += [
        (900, 1, 0.0, at(0)),
        (900, 2, 0.0, at(0)),
        (901, 999, 5.0, at(0)),
        (902, 3, -INFINITY, at(0)),
    ]
    return rows + rows[:20]


RATING_LINES = [
    "user\titem\trating\ttime",
    "",
    "196\t1\t1\t1735689700",
    "196\t1\t1\t1735689700",
    "721\t1\t3\t5",
    "100\t0\t3\t1735689601",
    "101\t0\t5\t1735689601",
    "104\t0\t4.5\t1735689602",
    "900\t3\t2\t1735689700",
    "000777\t4\t123456789.25\t9999999999",
    "1 2 3 4",
    "1\t2\t3\t4\t",
    "1234567890123456789\t2\t3\t4",
    "1\t-2\tx\t4",
    "1\t2\t4,5\t4",
    "1\t2\t4.\t4",
    "1\t2\tNaN\t4",
    "1\t2\t3\t1735689700000",
    "1\t2\t3\t4\n",
    "１\t2\t3\t4",
]


def _make_basket_rows(rng):
    days_since_prior = [
        "",
        "15.0",
        "15.9",
        "-1.5",
        "7",
        "3.",
        "NA",
        "3,0",
        " 6.0",
        "6.0\n",
        "1e2",
        "1234567890",
    ]
    days_since_prior += [None, "2.0", "9.0"]
    orders, priors, trains = [], [], []
    for user_id in [163668, 1636680, -7, None, *range(1, 40)]:
        for order_number in [1, 2, 2, 10, None, 0][: rng.randint(1, 6)]:
            order_id = len(orders) * 13 - 20
            eval_set = rng.choice(["prior"] * 8 + [None])
            hour = rng.choice([8, None])
            orders.append(
                (
                    order_id,
                    user_id,
                    eval_set,
                    order_number,
                    1,
                    hour,
                    rng.choice(days_since_prior),
                )
            )
            for cart_index in range(rng.randrange(6)):
                product_id = rng.choice([1, 1, None, *range(2, 14)])
                priors.append(
                    (
                        order_id,
                        product_id,
                        rng.choice([cart_index + 1] * 5 + [None]),
                        rng.choice([0, 1, 1, 2, None]),
                    )
                )
        order_id, eval_set = len(orders) * 13 - 20, rng.choice(
            ["train", "train", "test"]
        )
        orders.append(
            (order_id, user_id, eval_set, 11, None, 9, rng.choice(days_since_prior))
        )
        if eval_set == "train":
            trains += [
                (order_id, rng.choice([1, 1, None, 77, *range(2, 14)]))
                for _ in range(rng.randrange(5))
            ]
    priors += [(10**12, 1, 1, 1), (10**12, 50, 2, 0), (-20, 60, 1, None)]
    return orders, priors + priors[:9], [*trains, (10**12 + 1, 1), *trains[:3]]


DICTIONARY = [
    ("研究", 50),
    ("研究", 10),
    ("研究生", 20),
    ("生命", 40),
    ("生命", 40),
    ("命", 5),
    ("起源", None),
    ("生命起源", 0),
    ("足球", 30),
    ("比赛", 30),
    ("𠀀𠀁", 3),
    (" 市场", 9),
    ("AI", 4),
    ("球x", 4),
    ("", 2),
    (None, 8),
]

RAW_NEWS = [
    None,
    "",
    "……！",
    "研究生命起源",
    "研究",
    "研究生命起源",
    "足球x比赛AI2025年\n研究，生命",
    f"𠀀𠀁𠀀𠀁 cafe{COMBINING_ACCENT}s ＡＢ a 𝐀𝐁𝐂 x_y",
    "<b>市场</b>足球足球" + "比赛" * 40,
]


def _make_labeled_news_rows(rng):
    words_by_label = {
        "sport": ["足球", "比赛", "goal", "，"],
        "science": ["研究", "生命", "起源", "AI", "，"],
        "Sport": ["足球", ""],
    }
    texts = []
    for _ in range(40):
        label = rng.choice(["sport", "sport", "science", "science", "Sport"])
        texts.append(
            " ".join(rng.choices(words_by_label[label] + ["𠀀𠀁"], k=rng.randint(1, 9)))
            + "##@@##"
            + label
        )
    texts += [
        None,
        "",
        "no label",
        "足球##@@##",
        "##@@##sport",
        " 足球  比赛 ##@@##sport ##@@##x",
    ]
    texts += [f"a\tb{WIDE_SPACE}c##@@##𠀀"]
    rows = list(enumerate(texts + texts[:2], -6))
    return rows + [
        (100, "unheard of##@@##puzzles"),
        (105, "足球 " * 2000 + "##@@##sport"),
        (101, "z##@@##ｚ"),
    ]


LINES = [
    "a b a",
    None,
    "",
    "   ",
    " a  b ",
    "A\tb\x0bc\fd",
    f"a{NO_BREAK_SPACE}b {WIDE_SPACE}",
    "(x,1) ,) ((",
    "two\nlines\r \\n",
    "\N{BYTE ORDER MARK}marked",
    "足球 比赛 goal",
    "研究  生命",
]

CORRUPT_MESSAGES = [
    None,
    "",
    "null",
    "[1]",
    "relay reset",
    '{"order_id": 7,',
    '{"order_id": 7} tail',
    '{"day": }',
]


def _make_message_rows(rng):
    rows = []
    next_offset = {
        ("orders", 0): 2**33,
        ("orders", 1): 10,
        ("orders", 2): 0,
        ("app", 0): 5,
        ("app", 1): 0,
    }
    for index in range(120):
        order = {
            "order_id": rng.choice(
                [-20, -7, 6, "06", "tmp_1", None, *range(1000, 1030)]
            ),
            "user_id": rng.choice([163668, 163668, 7, "guest é", None]),
            "eval_set": "prior",
            "order_number": rng.choice([1, 2]),
            "order_dow": rng.choice([1, 1, "1", "", " 2  3 ", " ", None]),
            "hour": rng.choice([8, 8, "08", None]),
            "day": rng.choice([0.0, 15.9, "", "NA", -1.5, None]),
            "origin": {"order_id": 0, "tags": ["a}", "b"]} if index % 9 == 0 else None,
        }
        value = (
            CORRUPT_MESSAGES[index // 15]
            if index % 15 == 3
            else "{}" if index == 5 else json.dumps(order)
        )
        topic_partition = rng.choice(list(next_offset))
        next_offset[topic_partition] += rng.choice([1, 1, 3])
        arrival_time = index * 0.5 + (400 if index > 90 else 0)
        sent_time = rng.choice(
            [
                None,
                arrival_time - 1,
                arrival_time - 60,
                arrival_time - 60.001,
                arrival_time + 5,
                0,
            ]
        )
        rows.append(
            (
                *topic_partition,
                next_offset[topic_partition],
                None,
                value,
                at(sent_time),
                at(arrival_time),
            )
        )
    return rows


COMMITS = [
    ("group1", "orders", 0, 5, at(1)),
    ("group1", "orders", 1, 40, at(1)),
    ("group1", "orders", 1, 20, at(2)),
    ("group1", "orders", 1, 25, at(2)),
    ("group1", "orders", 1, 25, at(2)),
    ("group1", "orders", 1, None, at(3)),
    ("group1", "orders", 2, 9999, at(1)),
    ("group1", "app", 0, 8, at(1)),
    ("group1", "gone", 0, 8, at(1)),
    ("audit", "app", 0, 12, at(1)),
    ("audit", "app", 1, 0, at(1)),
    ("failing", "orders", 0, None, at(1)),
]
