"""Small synthetic source tables with many invalid records, ties and boundary values, and one hot student key."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

LARGE_INT = 2**40
INT_MAX = 2**31 - 1

# All names and titles are synthetic test data, some deliberately malformed.
NAMES = [
    "Kim",
    "kim",
    "Kim ",
    "Zoë",
    "Zoë",
    "",
    "a\nb",
    "\U0001f600" * 100,
    "～",
    "x" * 101,
    None,
]
TITLES = ["Knots", "knots", " Knots", "Sails", "", "t" * 200, "t" * 201, None]
PRICES = [
    Decimal(text)
    for text in ("10.00", "10.01", "0.00", "-5.00", "9999.99", "-10000.00")
] + [None]
EXTRACT_TIMES = [
    datetime(2024, 1, 1, 2),
    datetime(2024, 6, 30, 23, 59, 59),
    datetime(2024, 7, 1, 2),
    datetime(2024, 7, 1, 15),
    datetime(2024, 7, 20),
    datetime(2025, 10, 1),
    datetime(2026, 1, 3, 8),
]
ANCHOR_TIMES = [
    datetime(2024, 7, 1),
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 7, 1),
    datetime(2025, 10, 1),
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)

    def maybe_replace(value, *replacements, rate=0.12):
        return rng.choice(replacements) if rng.random() < rate else value

    def pick_foreign_key(ids: list[int], hot_key_rate: float = 0.0):
        return maybe_replace(
            ids[0] if rng.random() < hot_key_rate else rng.choice(ids),
            None,
            999,
            rate=0.05,
        )

    def make_timestamp() -> datetime:
        offset = timedelta(
            days=rng.randint(-15, 15), minutes=rng.choice([0, 30, 60, 61, 90])
        )
        timestamp = (
            rng.choice(ANCHOR_TIMES)
            + offset
            + timedelta(microseconds=rng.choice([-1, 0, 0, 0, 1]))
        )
        return maybe_replace(
            timestamp,
            datetime(1999, 12, 31, 23),
            datetime(2000, 1, 1),
            datetime(2026, 1, 3),
            rate=0.04,
        )

    def make_attempt() -> tuple:
        started_at = make_timestamp()
        delay = timedelta(hours=rng.choice([-3, 0, 0, 1, 24, 24, 25, 24 * 7, 24 * 500]))
        return (
            pick_foreign_key(student_ids, hot_key_rate=0.3),
            pick_foreign_key(quiz_ids, hot_key_rate=0.3),
            maybe_replace(started_at, None, rate=0.03),
            maybe_replace(
                rng.choice([20, 35, 59, 59, 60, 61, 95]), None, -1, 0, 150, INT_MAX
            ),
            maybe_replace(
                rng.choice([299, 300, 599, 600, 1800, 3600]), None, 0, -7, 400_000
            ),
            maybe_replace(rng.randint(1, 3), None, 0, 9, INT_MAX),
            started_at + delay,
        )

    def make_student(student_id) -> tuple:
        return (
            student_id,
            maybe_replace(rng.choice(NAMES[:9]), *NAMES),
            maybe_replace(make_timestamp().date(), None),
        )

    def make_quiz(quiz_id) -> tuple:
        return (
            quiz_id,
            pick_foreign_key(module_ids),
            maybe_replace("Check", *TITLES),
            maybe_replace(100, None, 0, 50, 99, rate=0.3),
        )

    def mutate_course(course: tuple) -> tuple:
        new_values = (
            rng.choice(TITLES),
            pick_foreign_key(category_ids),
            pick_foreign_key(instructor_ids),
            rng.choice(PRICES),
        )
        change_rates = (0.15, 0.5, 0.3, 0.25)
        return tuple(
            maybe_replace(old, new, rate=rate)
            for old, new, rate in zip(course, new_values, change_rates)
        )

    student_ids = [-4, 0, LARGE_INT, *range(1, 90)]
    instructor_ids = [LARGE_INT, *range(1, 9)]
    category_ids = [1, 2, 3, 4, 5, 1, 2, 3, 6]
    course_ids = [LARGE_INT, -1, *range(1, 29)]
    module_ids = list(range(1, 70))
    quiz_ids = [LARGE_INT, *range(1, 80)]

    snapshots, current_courses = [], []
    for course_id in course_ids:
        base_course = (
            "Knots",
            rng.choice(category_ids),
            rng.choice(instructor_ids),
            PRICES[0],
        )
        for extracted_at in EXTRACT_TIMES:
            snapshots += [
                (course_id, extracted_at, *mutate_course(base_course))
            ] * maybe_replace(1, 0, 0, 2, rate=0.3)
        current_courses += [(course_id, *mutate_course(base_course))] * maybe_replace(
            1, 0
        )
    current_courses.append((500, "New", 1, 1, PRICES[0]))

    def sample_prior_ids(ids: list[int]) -> list:
        return [*rng.sample(ids, len(ids) * 2 // 3), *rng.sample(ids, 3), None, 999]

    prior_rows = [
        ("student", *(row[0], None, None), *row[1:], None, None)
        for row in map(make_student, sample_prior_ids(student_ids))
    ]
    prior_rows += [
        ("instructor", None, key, None, rng.choice(NAMES), None, None, None)
        for key in sample_prior_ids(instructor_ids)
    ]
    prior_rows += [
        ("quiz", None, None, row[0], row[2], None, row[1], row[3])
        for row in map(make_quiz, sample_prior_ids(quiz_ids))
    ]

    attempts = [make_attempt() for _ in range(3000)]
    attempts += attempts[:60] + [
        (*row[:6], row[6] + timedelta(days=600)) for row in attempts[40:120]
    ]
    rng.shuffle(attempts)
    enrollments = [
        (
            LARGE_INT + i,
            pick_foreign_key(rng.choice([course_ids[:4], course_ids[:4], course_ids])),
            pick_foreign_key(student_ids, hot_key_rate=0.3),
        )
        + (maybe_replace(make_timestamp().date(), None, rate=0.05),)
        for i in range(1400)
    ]
    return {
        "student": [make_student(student_id) for student_id in student_ids],
        "instructor": [
            (key, maybe_replace(rng.choice(NAMES[:5]), None)) for key in instructor_ids
        ],
        "category": [
            (1, "Boats"),
            (2, None),
            (3, "ALL CATEGORIES"),
            (4, "Boats"),
            (5, "boats "),
            (6, "c" * 101),
        ],
        "course": current_courses,
        "course_module": [
            (
                key,
                pick_foreign_key(course_ids, hot_key_rate=0.1),
                maybe_replace(rng.randint(1, 4), None),
            )
            for key in module_ids
        ],
        "quiz": [make_quiz(quiz_id) for quiz_id in quiz_ids],
        "quiz_attempt": attempts,
        "enrollment": enrollments,
        "skill": [(key, rng.choice(NAMES)) for key in range(1, 9)],
        "course_skill_tag": [
            (pick_foreign_key(course_ids), pick_foreign_key(list(range(1, 8))))
            for _ in range(70)
        ],
        "course_snapshot": snapshots,
        "prior_extract": prior_rows,
    }
