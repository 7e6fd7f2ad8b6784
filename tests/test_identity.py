"""Tests for customer matching and merging. All names and phone numbers here are synthetic."""

import itertools
import random
import re
from collections import defaultdict

from forecourt.plans.identity import queries, resolution
from forecourt.sources.folder import TableFolder
from forecourt.tables import BRIDGE_SALES, CUSTOMERS, SNOW_SALES
from tests.support import create_df, levenshtein, collect_sorted_rows

# Each list holds one person's records, with the expected survivor first.
PEOPLE = [
    [
        (5, "Annika Leeward", "+1-202-555-0101"),
        (1, "ANNIKA LEEWARD", "(202)555-0101x12"),
        (2, "Leeward, Dr. Annika", "202.555.0101"),
        (3, "Annika Leewrad", "2025550101"),
        (4, "Annika Léeward", "+1-202-555-0199"),
    ],
    [(10, "Tom Leeward", "+1-202-555-0101")],
    [(11, "Tom Leeward Jr.", "+1-202-555-0101")],
    [(12, "Ann Lee", "+1-202-555-0102")],
    [(13, "Dan Lee", "+1-202-555-0102")],
    [(20, "Bo Kim", "+1-202-555-0110")],
    [(21, "Bo Kim", "+1-202-555-0111")],
    [(22, "Bo Kim", "+1-202-555-0112")],
    [(23, "Bo Lee", "+1-202-555-0113")],
    [(24, "Bo Lee", "+1-202-555-0114")],
    [(30, "null", "+1-202-555-0120")],
    [(31, "null", "+1-202-555-0120")],
    [(32, None, None)],
    [(33, None, None)],
    [(34, "Bo Kim", "unknown")],
    [(35, "Bo Kim", "unknown")],
]


def test_similar_customers_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    customers_by_phone = defaultdict(list)
    for customer_id, name, phone in collect_sorted_rows(
        TableFolder(spark, data_dir)["shop_customers"].dropna()
    ):
        digits = re.sub("[^0-9]", "", phone.split("x")[0])
        if len(digits) >= 10:
            normalized_name = re.sub(" +", " ", name.lower().strip(" "))
            customers_by_phone[digits[-10:]].append((customer_id, normalized_name))
    expected = sorted(
        (left_id, right_id, distance)
        for customers in customers_by_phone.values()
        for (left_id, left_name), (right_id, right_name) in itertools.combinations(
            customers, 2
        )
        if (distance := levenshtein(left_name, right_name)) <= 2
    )
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert collect_sorted_rows(queries.similar_customers(spark, data_dir)) == expected


def test_deduplicates_customers_and_remaps_sales_to_survivors(spark, layer):
    customer_ids = [5, 5, 1, 1, 1, 4, 10, None, 999]
    snow_sales = [
        (n, 1, 1, customer_id, 1, "2022-01-01", 0)
        for n, customer_id in enumerate(customer_ids)
    ]
    tables = {
        CUSTOMERS.name: create_df(spark, CUSTOMERS, itertools.chain(*PEOPLE)),
        SNOW_SALES.name: create_df(spark, SNOW_SALES, snow_sales),
        BRIDGE_SALES.name: create_df(
            spark, BRIDGE_SALES, [(None, 1, 3, "2022-01-01", 0)]
        ),
    }
    resolution.resolve_customers(tables, layer, across_phones=True)

    published = layer.reopen()
    expected_survivors = sorted(
        (record[0], person[0][0]) for person in PEOPLE for record in person
    )
    assert (
        collect_sorted_rows(published[resolution.PERSONS], "customer_id", "survivor_id")
        == expected_survivors
    )
    assert collect_sorted_rows(published[CUSTOMERS.name]) == [
        person[0] for person in PEOPLE
    ]
    remapped_sales = collect_sorted_rows(
        published[SNOW_SALES.name], "sale_id", "customer_id"
    )
    assert remapped_sales == list(enumerate([5, 5, 5, 5, 5, 5, 10, None, 999]))
    assert collect_sorted_rows(published[BRIDGE_SALES.name], "customer_id") == [(5,)]
    matches = collect_sorted_rows(
        published[resolution.PERSONS].dropna(), "customer_id", "matched_by"
    )
    assert matches == [(1, "phone"), (2, "phone"), (3, "phone"), (4, "rare_name")]


def test_rare_name_match_yields_candidate_without_merging(spark, layer):
    tables = {
        CUSTOMERS.name: create_df(spark, CUSTOMERS, PEOPLE[0]),
        SNOW_SALES.name: create_df(spark, SNOW_SALES, []),
    }
    resolution.resolve_customers(tables, layer)
    assert collect_sorted_rows(layer[resolution.PERSONS], "survivor_id") == [
        (2,),
        (2,),
        (2,),
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(layer[resolution.CANDIDATES]) == [(2, 4)]


def generate_customer_records(num_people):
    """Yield (true person ID, name, phone) rows with typos, second phones, households and shared names."""
    rng = random.Random(6)
    phone_numbers = itertools.count(2_025_550_000)

    def random_name():
        letters = ["bdfgklmnprstvz", "aeiou"] * 3
        return "".join(map(rng.choice, letters)).title()

    given_names = [random_name() for _ in range(300)]
    surnames = [random_name() for _ in range(3000)]
    for person_id in range(num_people):
        given_name = rng.choice(given_names)
        surname = rng.choice(surnames)
        phone = str(next(phone_numbers))
        name = f"{given_name} {surname}"
        typo_pos = rng.randrange(1, 5)
        yield person_id, name, phone
        yield from {
            0: [
                (
                    person_id,
                    f"{given_name} {surname[:typo_pos]}{surname[typo_pos + 1 :]}",
                    f"+1-{phone}",
                )
            ],
            1: [
                (
                    person_id,
                    f"{surname}, Dr. {given_name}".upper(),
                    f"({phone[:3]}) {phone[3:]}x7",
                )
            ],
            2: [
                (
                    person_id,
                    name[:typo_pos]
                    + name[typo_pos + 1]
                    + name[typo_pos]
                    + name[typo_pos + 2 :],
                    phone,
                )
            ],
            3: [(person_id, name, str(next(phone_numbers)))],
            4: [
                (num_people + person_id, f"{rng.choice(given_names)} {surname}", phone)
            ],
            5: [(num_people + person_id, f"{name} Jr.", phone)],
            6: [(num_people + person_id, name, str(next(phone_numbers)))],
        }.get(person_id % 12, [])


def test_precision_and_recall_against_ground_truth(spark):
    records = list(generate_customer_records(3000))
    customers_df = create_df(
        spark,
        CUSTOMERS,
        [(n, name, phone) for n, (_, name, phone) in enumerate(records)],
    )
    empty_sales_df = spark.createDataFrame([], "customer_id long, sales long")
    persons_df, candidates_df = resolution.resolve_identities(
        customers_df, empty_sales_df
    )

    def get_cluster_pairs(cluster_ids):
        members = defaultdict(list)
        for customer_id, cluster_id in enumerate(cluster_ids):
            members[cluster_id].append(customer_id)
        return {
            pair for ids in members.values() for pair in itertools.combinations(ids, 2)
        }

    true_pairs = get_cluster_pairs(person_id for person_id, *_ in records)
    candidate_pairs = set(collect_sorted_rows(candidates_df))
    merged_pairs = get_cluster_pairs(
        survivor_id
        for _, survivor_id in collect_sorted_rows(
            persons_df, "customer_id", "survivor_id"
        )
    )
    assert len(merged_pairs & true_pairs) >= 0.99 * len(merged_pairs)
    assert len(merged_pairs & true_pairs) >= 0.74 * len(true_pairs)
    assert len((merged_pairs | candidate_pairs) & true_pairs) >= 0.98 * len(true_pairs)
    # Name-only matches have about 50% precision, so they are not merged automatically.
    assert (
        0.4 * len(candidate_pairs)
        < len(candidate_pairs & true_pairs)
        < 0.6 * len(candidate_pairs)
    )
