"""Links between driver ids against a comparison of all pairs, and versions of driver rows."""

from __future__ import annotations

import random

from compare import data_dir

from pitwall.operators.components import connected
from pitwall.plans import people
from pitwall.plans.cleaning import cleaned
from pitwall.sources.files import read_source

LOG = "changeId bigint, changed string, driverId bigint, forename string, surname string, dob string, nationality string"


def linked(rows):
    """Person and number of ids of each driver, by comparing every two rows."""
    known = [
        (r.driverId, set(people.name_pieces(f"{r.forename} {r.surname}")), None if r.dob == "\\N" else r.dob) for r in rows
    ]
    person = {i: i for i, pieces, _ in known}
    changed = True
    while changed:
        changed = False
        for one, a, born_a in known:
            for other, b, born_b in known:
                alike = a and b and len(a & b) >= 0.7 * len(a | b) - 1e-9
                if alike and (born_a == born_b or born_a is None or born_b is None) and person[one] != person[other]:
                    person[one] = person[other] = min(person[one], person[other])
                    changed = True
    ids = list(person.values())
    return {(i, p, ids.count(p)) for i, p in person.items() if ids.count(p) > 1}


def test_name_pieces_ignore_case_accents_and_order():
    assert people.name_pieces("José  NÚÑEZ") == people.name_pieces("nunez jose")
    assert people.name_pieces("Bo") == ["_b", "bo", "o_"]
    assert people.name_pieces(" \t") == []


def test_links_are_those_of_all_pairs(spark):
    source = read_source(spark, data_dir("odd"), "driver_changes")
    assert {tuple(r) for r in people.driver_identity_links(source).collect()} == linked(source.collect())


def test_links_of_made_up_names(spark):
    made = random.Random(1)
    names = ["Ana Lima", "LIMA Ána", "Ana Limaa", "Anna Lima", "Ana Lime", "Bo Li", "Li Bo", "B L", "", "Jonathan Verstraeten"]
    rows = [
        (i, "2020-01-01", 100 + i // 2, made.choice(names), made.choice(names[:3] + [""]), made.choice(["1990-01-01", "1991-01-01", "\\N", None]), "x")
        for i in range(60)
    ] + [(100 + i, "2020-01-01", 500 + i, "Very", "Common", f"19{50 + i % 40}-01-01", "x") for i in range(80)]
    log = spark.createDataFrame(rows, LOG)
    assert {tuple(r) for r in people.driver_identity_links(log).collect()} == linked(log.collect())


def test_long_chains_are_one_component(spark):
    order = random.Random(2).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001)], "a bigint, b bigint")
    found = {r.node: r.least for r in connected(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(300)} | {1000: 1000, 1001: 1000}
    assert connected(links.limit(0), "a", "b").isEmpty()


def test_every_result_of_a_known_driver_has_one_version(spark, tmp_path):
    source = data_dir("sf0.01")
    changes, results = read_source(spark, source, "driver_changes"), cleaned(spark, source, "results")
    races = cleaned(spark, source, "races")
    history = people.driver_row_history(changes, results, races, f"{tmp_path}/versions")
    written = spark.read.parquet(f"{tmp_path}/versions")
    assert written.count() == results.count()
    known = results.join(races, results.res_raceId == races.races_raceId, "left_semi").join(
        changes, results.res_driverId == changes.driverId, "left_semi"
    )
    assert history.groupBy().sum("results").first()[0] == known.count() == written.where("version IS NOT NULL").count()
