"""Tests for fuzzy record linkage. All hospitals and their misspellings are synthetic."""

from random import Random

import pyarrow.parquet as pq
import pytest

from doortime.models import linkage
from doortime.operators import pieces
from doortime.queries.estimates import match_hospital_listings
from doortime.sources.tables import table_path
from tests.tables import create_df, hospital, values, write_data_dir


def make_hospital_record(facility_id: str, name: str, address: str, phone: int) -> dict:
    return hospital(
        facility_id,
        facility_name=name,
        address=address,
        telephone_number=f"{phone:010d}",
    )


def add_typo(text: str, rng: Random) -> str:
    pos = rng.choice([i for i, char in enumerate(text[:-1]) if char.isalpha()])
    swapped = text[pos + 1] + text[pos]
    typo = rng.choice(
        [text[pos + 1], "q" + text[pos + 1], "q" + text[pos : pos + 2], swapped]
    )
    return text[:pos] + typo + text[pos + 2 :]


def test_matching_compares_full_names_and_addresses(spark):
    rows = [
        make_hospital_record("01", "MERCY HEALTH - CHILDRENS", "1 Quince Avenue", 1),
        make_hospital_record("02", "MERCY HEALTH - REHABILITATION", "80 Tansy Road", 2),
        make_hospital_record(
            "03", "MERCY HEALTH - HEART INSTITUTE", "80 Tansy Road", 2
        ),
        make_hospital_record("04", "RIVERSIDE HOSPITAL", "5 Rue Lane", 3),
        make_hospital_record("05", "RIVERSIDE MEDICAL CENTER", "77 Dill Drive", 4),
        make_hospital_record("06", "RIVERSIDE HOSPITAL", "910 Sorrel Street", 5),
        make_hospital_record(
            "07", "SAINT VINCENT REGIONAL MEDICAL CENTER", "3 Basil Boulevard", 6
        ),
        make_hospital_record("08", "SAINT VINCENT REGIO", "3 Basil Boulevard", 6),
        make_hospital_record(
            "09", "NORTHWESTERN MEMORIAL HOSPITAL", "251 Chive Street", 7
        ),
        make_hospital_record(
            "10", "NORTWESTERN MEMORAL HOSPITAL", "251 Chive Street", 7
        ),
    ]
    result = linkage.match_misspelled_facilities(
        create_df(spark, "warehouse_hospitals", rows)
    )
    expected = [("07", "07"), ("08", "07"), ("09", "09"), ("10", "09")]
    assert values(result, "facility_id", "group_id") == expected


def test_precision_and_recall_on_sample_hospitals(spark, sample_dir, tmp_path):
    hospitals = pq.read_table(table_path(sample_dir, "warehouse_hospitals")).to_pylist()
    rng, listings, original_ids = Random(5), [], {}
    complete_rows = [row for row in hospitals if row["address"] and row["zip_code"]]
    for i, row in enumerate(rng.sample(complete_rows, 300)):
        name = row["facility_name"]
        address = row["address"]
        other = rng.choice(complete_rows)
        duplicate = {
            "facility_name": rng.choice(
                [add_typo(add_typo(name, rng), rng), name[:20]]
            ),
            "address": rng.choice([add_typo(address, rng), address[:-3].upper()]),
            "telephone_number": rng.choice([row["telephone_number"], None]),
        }
        same_name = {"address": f"{i} Wormwood Crescent", "telephone_number": None}
        same_address = {"facility_name": f"Yarrow {other['facility_name']}"}
        for kind, overrides in [
            ("again", duplicate),
            ("namesake", same_name),
            ("tenant", same_address),
        ]:
            listings.append(row | overrides | {"facility_id": f"{kind}{i}"})
            original_ids[f"{kind}{i}"] = row["facility_id"]

    data_dir = write_data_dir(
        tmp_path, warehouse_hospitals=hospitals, hospital_listings=listings
    )
    group_ids = dict(
        values(match_hospital_listings(spark, data_dir), "facility_id", "group_id")
    )
    matched = [
        new
        for new, old in original_ids.items()
        if group_ids.get(new, new) == group_ids.get(old, old)
    ]
    true_positives = sum(new.startswith("again") for new in matched)
    assert true_positives >= 0.97 * 300 and true_positives >= 0.99 * len(matched)


def test_skewed_zip_code_and_phone_blocks_are_split_without_losing_matches(
    spark, monkeypatch
):
    rng, rows = Random(6), []
    for i in range(1500):
        name, street = ("".join(rng.choices("bdgklmrstaeiou", k=10)) for _ in range(2))
        for variant, spelling in enumerate([name, add_typo(name, rng)]):
            rows.append(
                make_hospital_record(
                    f"{i}-{variant}", f"{spelling} Hospital", f"{i} {street} Rd", 1
                )
            )
    original_matching = linkage._matching
    pair_counts = []

    def matching_spy(pairs, listings):
        pair_counts.append(pairs.count())
        return original_matching(pairs, listings)

    monkeypatch.setattr(linkage, "_matching", matching_spy)
    result = linkage.match_misspelled_facilities(
        create_df(spark, "warehouse_hospitals", rows)
    )
    assert values(result, "group_size") == [(2,)] * len(rows)
    assert pair_counts[0] < linkage.BLOCK_LISTINGS * len(rows)


def test_matches_misspelled_unit_among_many_at_same_address(spark):
    rng = Random(7)
    units = ["".join(rng.choices("bdgklmrstaeiou", k=14)) for _ in range(40)]
    rows = [
        make_hospital_record(f"{i:02d}", f"MERCY HEALTH - {unit}", "80 Tansy Road", 2)
        for i, unit in enumerate([*units, "REHABILITATION", "REHABILTATION"])
    ]
    result = linkage.match_misspelled_facilities(
        create_df(spark, "warehouse_hospitals", rows)
    )
    assert values(result, "facility_id", "group_id") == [("40", "40"), ("41", "40")]


def test_matches_despite_house_number_and_phonetic_mismatch_in_large_zip_block(spark):
    rows = [
        make_hospital_record(f"{i}", f"District {i} Clinic", f"{i} Rue Lane", i)
        for i in range(10, 41)
    ]
    rows.append(
        make_hospital_record(
            "41", "NORTHWESTERN MEMORIAL HOSPITAL", "251 Chive Street", 41
        )
    )
    rows.append(
        make_hospital_record(
            "42", "NOLTHWESTERN MEMORIAL HOSPITAL", "257 Chive Street", 42
        )
    )
    result = linkage.match_misspelled_facilities(
        create_df(spark, "warehouse_hospitals", rows)
    )
    assert values(result, "facility_id", "group_id") == [("41", "41"), ("42", "41")]


def test_oversized_block_search_matches_all_pairs_comparison(spark, monkeypatch):
    rng, rows = Random(8), []

    def add_noise(text: str) -> str:
        for _ in range(rng.randrange(3)):
            text = add_typo(text, rng)
        return text[: rng.choice([None, None, -2, -5])]

    for i in range(120):
        name, street = ("".join(rng.choices("bdgklmrstaeiou", k=16)) for _ in range(2))
        name = name[: rng.choice([4, 9, 16])] + rng.choice(
            ["", " Hospital", " Med Ctr"]
        )
        zip_code = i % 3
        address = (
            f"{i} {street[: rng.choice([3, 16])]} Rd" if zip_code else "1 Rue Lane"
        )
        for variant in range(4):
            noisy_address = add_noise(address) if rng.random() < 0.9 else None
            row = make_hospital_record(
                f"{i}-{variant}",
                add_noise(name),
                noisy_address,
                2 * zip_code + variant % 2,
            )
            rows.append(row | {"zip_code": f"0000{zip_code}", "state": f"Q{zip_code}"})
    monkeypatch.setattr(pieces, "TILE_ITEMS", 16)
    monkeypatch.setattr(linkage, "SCREENS_PER_COMPARISON", 1)
    listings = linkage._normalize_for_matching(
        create_df(spark, "warehouse_hospitals", rows)
    ).localCheckpoint()

    def collect_matches() -> list[tuple]:
        pairs = linkage.generate_candidate_pairs(listings)
        return values(linkage._matching(pairs, listings), "node", "parent")

    search_matches = collect_matches()
    monkeypatch.setattr(linkage, "BLOCK_LISTINGS", len(rows))
    assert search_matches == collect_matches() and len(search_matches) > 100


def test_dissimilar_listings_in_same_zip_code_are_pruned_from_candidates(spark):
    rng, rows = Random(9), []
    for i in range(300):
        name, street = ("".join(rng.choices("bdgklmrstaeiou", k=10)) for _ in range(2))
        row = make_hospital_record(
            f"{i}", f"{name} Hospital", f"{i * 31} {street} Rd", i
        )
        rows.append(row | {"zip_code": f"0000{i % 10}"})
    listings = linkage._normalize_for_matching(
        create_df(spark, "warehouse_hospitals", rows)
    )
    assert linkage.generate_candidate_pairs(listings).count() < len(rows)


@pytest.mark.parametrize("screens", [1, 64])
def test_prefiltering_preserves_all_cross_join_matches(spark, monkeypatch, screens):
    rng, rows = Random(10), []

    def add_noise(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos] + rng.choice(["", *"q7ж𠀀"]) + text[pos + rng.randrange(2) :]
            )
        return text[: rng.choice([None, None, -2, -6])]

    for i in range(40):
        name, street = ("".join(rng.choices("bdgklmrstaeiouß", k=14)) for _ in range(2))
        name = rng.choice(["", "St ", "Saint "]) + name[: rng.choice([5, 9, 14])]
        name += rng.choice(["", " Hospital", " Med Ctr"])
        for variant in range(6):
            address = add_noise(f"{i * 37} N {street} {rng.choice(['Rd', 'Road'])}")
            noisy_address = address if variant else None
            rows.append(
                make_hospital_record(
                    f"{i}-{variant}", add_noise(name), noisy_address, variant % 2
                )
            )
    monkeypatch.setattr(linkage, "SCREENS_PER_COMPARISON", screens)
    rows = [row | {"zip_code": "00001"} for row in rows]
    listings = linkage._normalize_for_matching(
        create_df(spark, "warehouse_hospitals", rows)
    ).localCheckpoint()
    ids = listings.select("facility_id")
    all_pairs = ids.toDF("node").crossJoin(ids.toDF("parent")).filter("parent < node")
    result, expected = (
        values(linkage._matching(pairs, listings), "node", "parent")
        for pairs in (linkage.generate_candidate_pairs(listings), all_pairs)
    )
    assert result == expected and len(expected) > 50


def test_moderately_large_zip_blocks_skip_substring_search(spark, monkeypatch):
    rows = [
        make_hospital_record(f"{i}", f"Ward {i} Clinic", f"{i} Rue Lane", i)
        for i in range(100, 400)
    ]
    rows.append(make_hospital_record("41", "ST VINCENT MED CTR", "251 N Chive St", 41))
    rows.append(
        make_hospital_record(
            "42", "SAINT VINCNT MEDICAL CENTER", "257 North Chive Street", 42
        )
    )
    monkeypatch.setattr(
        linkage, "sharing_a_piece", lambda _: pytest.fail("searched by pieces")
    )
    result = linkage.match_misspelled_facilities(
        create_df(spark, "warehouse_hospitals", rows)
    )
    assert values(result, "facility_id", "group_id") == [("41", "41"), ("42", "41")]
