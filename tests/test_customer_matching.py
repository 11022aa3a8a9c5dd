"""The learned matcher finds planted duplicates that the fixed rule misses. All people are made up for the test."""

import random
from datetime import date, timedelta
from string import ascii_lowercase

from cupel import schemas
from cupel.identity import queries
from tests.support import assert_rows, write_snapshot


def generate_people_with_duplicates() -> tuple[list[tuple], set[tuple[int, int]]]:
    rng = random.Random(6)
    first_names, last_names = (
        ["".join(rng.sample(ascii_lowercase, 7)) for _ in range(n)] for n in (60, 400)
    )
    people = [
        (
            rng.choice(first_names),
            rng.choice(last_names),
            date(1950, 1, 1) + timedelta(rng.randrange(18_000)),
            rng.choice(["DE", "US", "Chile", "Japan"]),
        )
        for _ in range(1500)
    ]
    perturbations = [
        lambda first, last, dob: (first.upper(), f' "{last}" ', dob),
        lambda first, last, dob: (first[1:], last, dob),
        lambda first, last, dob: (first, last + "x", dob),
        lambda first, last, dob: (first, last[1] + last[0] + last[2:], dob),
        lambda first, last, dob: (last, first, dob),
        lambda first, last, dob: (
            first,
            last,
            dob.replace(day=dob.day + 10 if dob.day < 19 else dob.day - 10),
        ),
    ]
    true_pairs = set()
    for original_id, (*fields, country) in enumerate(people[:120]):
        true_pairs.add((original_id, len(people)))
        people.append(
            (*perturbations[original_id % len(perturbations)](*fields), country)
        )
    return [
        *people,
        (None, None, None, None),
        ("", "  ", date(1900, 1, 1), ""),
    ], true_pairs


def test_merges_injected_duplicates_with_high_precision_and_recall(spark, tmp_path):
    people, true_pairs = generate_people_with_duplicates()
    tables = {
        schemas.CUSTOMERS: [
            (n, None, first, last, None, None, None)
            for n, (first, last, *_) in enumerate(people)
        ],
        schemas.DEMOGRAPHICS: [
            (f"KN{n:010}", person[2], None) for n, person in enumerate(people)
        ],
        schemas.LOCATIONS: [
            (f"KN-{n:010}", person[3]) for n, person in enumerate(people)
        ],
    }
    folder = write_snapshot(tmp_path, tables)
    pairs = queries.learned_customer_matching(spark, folder).collect()
    merged_pairs = {pair[:2] for pair in pairs if pair.master_id is not None}
    rule_based_pairs = {
        pair[:2] for pair in queries.duplicate_customer_pairs(spark, folder).collect()
    }
    assert len(merged_pairs & true_pairs) >= 0.95 * max(
        len(true_pairs), len(merged_pairs)
    )
    assert len(rule_based_pairs & true_pairs) <= 0.25 * len(true_pairs)
    assert all(
        pair.master_id <= pair.customer_id_a
        for pair in pairs
        if pair[:2] in merged_pairs
    )


def test_handles_edge_case_and_empty_tables(spark, snapshots):
    pairs = queries.learned_customer_matching(spark, snapshots["odd"]).collect()
    assert pairs and all(0 <= pair.match_probability <= 1 for pair in pairs)
    assert queries.learned_customer_matching(spark, snapshots["empty"]).isEmpty()


def test_same_name_customers_with_null_birth_date_are_not_dropped(spark, tmp_path):
    earlier_dob = date(1960, 3, 4)
    later_dob = date(1991, 8, 17)
    people = [
        (earlier_dob, "Chile"),
        (later_dob, "Japan"),
        (None, "Japan"),
        (None, "Peru"),
        (None, "Japan"),
    ]
    tables = {
        schemas.CUSTOMERS: [
            (n, None, "Ana", "Berg", None, None, None) for n in range(len(people))
        ],
        schemas.DEMOGRAPHICS: [
            (f"KN{n:010}", dob, None) for n, (dob, _) in enumerate(people)
        ],
        schemas.LOCATIONS: [
            (f"KN-{n:010}", country) for n, (_, country) in enumerate(people)
        ],
    }
    pairs = queries.learned_customer_matching(
        spark, write_snapshot(tmp_path, tables), threshold=0.0
    )
    expected = [(1, 2, False, 1), (2, 4, False, 1), (0, 3, True, None)]
    assert_rows(
        pairs.select("customer_id_a", "customer_id_b", "ambiguous", "master_id"),
        expected,
    )
