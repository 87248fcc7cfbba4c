"""A small dataset covering the edge cases that the jobs must handle.

All data is synthetic, including the deliberately malformed text lines.
"""

import math
import random

from tests.folders import timestamp_at

GUEST, SECOND_GUEST, HIT = 7, 8, 100
LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
ITEMS = [SMALLEST_ID, -3, 0, *range(HIT, HIT + 44), LARGEST_ID]
USERS = [SMALLEST_ID, -5, 0, *range(20, 58), LARGEST_ID]
STARS = [1.0, 1.5, 2.0, 3.0, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0, 5.0]
BAD_RATINGS = [None, math.nan, math.inf, 0.0, 0.999, 5.001, -1.0]

TITLES = [
    None,
    "",
    "Plain (1999)",
    "Padded (1999)  ",
    "Tabbed (1999)\t",
    "Broken line (1999)\n",
    "Early (0042)",
    "Two years (1984) (2001)",
    "Wide digits (１９９９)",
    'Élan, "The" (2001)',
    "Year inside (1999) II",
    "ヌムュ 😀 (2001)",
]

ODD_RATING_LINES = [
    None,
    "",
    " \t \r",
    "user|item|rating|time",
    "1|2",
    "||",
    " 001 | 102 | 4.50 \r",
    "1|103|5|x|y|z",
    "1|104|3,5",
    "1|105|NaN",
    "1|106|４",
    "1|107|4.",
    "1|108|0",
    "1|109|5.01",
    "1|110|" + "9" * 400,
    "1|111|4 ",
    "1|112|2|99999999999999999",
    "-1|100|3",
    "1234567890123456789|100|3",
    "999999999999999999|100|3",
    '"1"|100|3',
    "1:|100|3",
]

SHEET_LINES = [
    None,
    "",
    "item,title,rating",
    "1,Plain (1999),4",
    "2,Plain (1999),",
    "3,Plain (1999)",
    '4,"Comma, The (2001)",3.5\r',
    '"5","""Quoted"" twice","2"',
    '6,"",',
    '7," padded ",  ',
    " 8 ,  Élan 😀 , 1 ",
    '9, "late quote",1',
    '10,stray " quote,1',
    '11,"unclosed,1',
    "12,Comma, The (2001),3",
    "13,Comma, The (2001)",
    "14;Semicolons;3",
    "15,Words,five",
    "16,Too high,5.5",
    "17",
    "x18,Letter,3",
    '19,"Two\nlines",3',
    '20,"' + 'long, ""very"" ' * 2000 + '",5',
    "1,Listed again,2",
]


def _generate_rating(user: int, item: int, rng: random.Random) -> float:
    """Generate a noisy rating, modelling two user clusters with opposite preferences."""
    if rng.random() < 0.35:
        return rng.choice(STARS)
    return rng.choice([4.0, 5.0] if (user + item) % 2 else [1.0, 2.0])


def _ratings(rng: random.Random) -> list[tuple]:
    ratings = [
        (user, item, _generate_rating(user, item, rng))
        for user in USERS
        for item in {HIT, *rng.sample(ITEMS, rng.choice([1, 2, 6, 12, 22, 26, 30]))}
    ]
    ratings += [
        (GUEST, item, rng.choice(STARS)) for item in ITEMS[:-2] for _ in range(4)
    ]
    ratings += [(SECOND_GUEST, item, rng.choice(STARS)) for item in ITEMS]
    for constant_rater, rating in ((60, 5.0), (61, 1.0), (62, 3.5)):
        ratings += [(constant_rater, item, rating) for item in ITEMS[2:8]]
    ratings += [
        (63, item, rating) for item, rating in zip(ITEMS[3:], (1.0, 5.0, 2.0, 4.0, 3.0))
    ]
    ratings += [
        (clone_id, item, rating)
        for user, item, rating in ratings
        if user == 20
        for clone_id in (64, 65)
    ]
    ratings += [
        (66, 900, 5.0),
        (66, 901, 1.0),
        (21, 902, 4.0),
        (None, HIT, 3.0),
        (22, None, 3.0),
    ]
    ratings += [(23, HIT, rating) for rating in BAD_RATINGS] + [
        (67, HIT, None),
        (None, None, None),
    ]
    day_offsets = [-800, -460, -365, -200, -93, -92, -3]
    rows = [
        (*row, timestamp_at(days=rng.choice(day_offsets), seconds=rng.choice([-1, 0])))
        for row in ratings
    ]
    return rows + rng.sample(rows, 25)


def _generate_sheets(rng: random.Random) -> list[tuple]:
    def build_sheet(user, items, ratings):
        padded_ratings = [*ratings, *[None] * len(items)]
        return [
            (user, item, rng.choice(TITLES), rating)
            for item, rating in zip(items, padded_ratings)
        ]

    rows = build_sheet(
        80, ITEMS + [950, 951], [_generate_rating(80, item, rng) for item in ITEMS[:21]]
    )
    rows += build_sheet(81, ITEMS[5:25], [])
    rows += build_sheet(82, ITEMS[3:30], [1.0, 5.0, 3.0])
    rows += build_sheet(83, ITEMS[3:12], [5.0, 5.0])
    rows += build_sheet(84, ITEMS[3:7], [2.0, 4.5])
    rows += build_sheet(20, ITEMS[3:30] + [999], [1.0, 2.0, 5.0, *BAD_RATINGS])
    rows += [
        (80, ITEMS[0], "AGAIN", 3.0),
        (80, ITEMS[1], "again", None),
        (80, None, "no id", 4.0),
    ]
    return rows + [
        (81, ITEMS[5], "A", None),
        (81, ITEMS[5], None, None),
        (85, None, None, None),
    ]


def _generate_files_and_lines(
    ratings: list[tuple], rng: random.Random
) -> tuple[list[tuple], list[tuple]]:
    formats = {
        1: ("train", "\t"),
        2: ("train", "::"),
        3: ("test", "|"),
        4: ("test", ".*"),
        5: ("Train", "\t"),
        6: ("", "::"),
        7: ("train", ""),
    }
    lines = []
    for file_id, (_, separator) in {**formats, 9: ("unlisted", "\t")}.items():
        rating_lines = [
            f"{user}|{item}|{rating}|1700000000" for user, item, rating, _ in ratings
        ]
        texts = rng.sample(rating_lines, 220 if file_id < 3 else 40) + ODD_RATING_LINES
        lines += [
            (file_id, line_no, text and text.replace("|", separator))
            for line_no, text in enumerate(texts, 1)
        ]
    expected_line_counts = {1: 220 + len(ODD_RATING_LINES), 2: 1000, 3: 5, 10: 0, 11: 3}
    manifest = {**formats, 10: ("test", "\t"), 11: ("test", "\t"), 12: ("test", "\t")}
    files = [
        (key, f"site/{key}", *spec, expected_line_counts.get(key))
        for key, spec in manifest.items()
    ]
    return files, lines + rng.sample(lines, 20)


def _generate_events(ratings: list[tuple], rng: random.Random) -> list[tuple]:
    events = []
    for _ in range(420):
        user = rng.choice([GUEST, 90, 91, *USERS[:9], LARGEST_ID, None])
        item = rng.choice([11, 11, 11, *ITEMS, None])
        kind = rng.choice(["rate"] * 12 + ["retract", "retract", "RATE", "skip", ""])
        rated_at = timestamp_at(
            days=rng.choice([0, 0, 1, 5, 20]), minutes=15 * rng.randrange(-6, 6)
        )
        events.append((user, item, kind, rng.choice(STARS * 6 + BAD_RATINGS), rated_at))
    for user, item, _, rated_at in rng.sample(ratings, 40):
        event_time = rng.choice([rated_at, timestamp_at(days=-900)])
        events.append((user, item, rng.choice(["rate", "retract"]), 1.0, event_time))
    events += [
        (66, 900, "retract", None, timestamp_at()),
        (66, 901, "retract", 9.0, timestamp_at()),
    ]
    for user, n_items in ((60, 23), (94, 20), (95, 19)):
        events += [
            (user, item, "rate", 3.0, timestamp_at(hours=item % 9))
            for item in ITEMS[:n_items] * 2
        ]
    events += [
        (92, 11, "rate", 4.0, timestamp_at(seconds=second))
        for second in (0, 1800, 3601)
    ]
    events += [
        (93, 11, "rate", 2.0, timestamp_at(days=-25_000, seconds=second))
        for second in (-1, 0)
    ]
    delays = [
        timestamp_at(**delay) - timestamp_at()
        for delay in ({}, {"hours": 168}, {"days": 7, "microseconds": 1})
    ]
    rows = [
        (event_id, *event, event[-1] + rng.choice(delays))
        for event_id, event in enumerate(events, -5)
    ]
    rows += rng.sample(rows, 40)
    return rng.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    ratings = _ratings(rng)
    test_mask = [
        row[0] not in (20, 63, 64, 65) and rng.random() < 0.2 for row in ratings
    ]
    cold_start_ratings = [
        (70, HIT, 4.0),
        (70, HIT + 1, 2.0),
        (70, 950, 3.0),
        (20, 950, 5.0),
        (64, HIT, 4.0),
    ]
    files, lines = _generate_files_and_lines(ratings, rng)
    sheet_lines = [
        (user, *line) for user in (1, 2) for line in enumerate(SHEET_LINES, 1)
    ]
    return {
        "ratings": ratings,
        "train_ratings": [
            row for row, is_test in zip(ratings, test_mask) if not is_test
        ],
        "test_ratings": [row for row, is_test in zip(ratings, test_mask) if is_test]
        + [(*row, timestamp_at()) for row in cold_start_ratings],
        "movies": [(item, rng.choice(TITLES)) for item in [*ITEMS, 950, 951]],
        "personal_sheets": _generate_sheets(rng),
        "sheet_lines": sheet_lines + sheet_lines[:9],
        "rating_files": files,
        "rating_lines": lines,
        "rating_events": _generate_events(ratings, rng),
    }
