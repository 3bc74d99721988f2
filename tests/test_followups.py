"""Corrected deliveries, code links, addresses, distances and key checks on small
hand-built tables. All names, codes and addresses are made up for the tests."""

from __future__ import annotations

import math
import os
import random

import pytest

from comarca import config, jobs
from comarca.operators.nearest import EARTH_RADIUS_KM, nearest_km
from comarca.plans import census, directory, linkage, revisions
from comarca.sources.workspace import new_folder
from comarca.streaming.coverage import compact_revisions_state, population_wide_revised, start_revisions_stream

from .workbooks import write

CELLS = "source string, pos long, c0 string, c1 string, c2 string, c3 string"


def sheet(areas: dict[str, tuple[int, int, int]]) -> list[tuple]:
    """Label and count cells of a sheet with one row per school-age band."""
    rows = [("Title", None)]
    for code, people in areas.items():
        rows += [(f"AREA # {code}", f"Area {code}"), ("Edad", "Casos")]
        rows += [(age, str(n)) for age, n in zip(("3", "7", "15"), people, strict=True)]
    return rows


NORTH = sheet({"06001": (1, 2, 3), "06002": (4, 5, 6)})
NORTH_2 = sheet({"06001": (10, 2, 3), "06002": (4, 5, 6)})
NORTH_3 = sheet({"06001": (10, 20, 3)})
SOUTH = sheet({"06001": (100, 100, 100)})
EMPTY = [("Title", None)]


def cells(name: str, rows: list[tuple]) -> list[tuple]:
    return [(name, i, None, c1, c2, None) for i, (c1, c2) in enumerate(rows)]


def totals(df) -> dict:
    return {r["department_id"]: r["pop_total"] for r in df.collect()}


@pytest.mark.parametrize("order", [["", "-v2", "-v3"], ["-v3", "", "-v2"]])
def test_revised_sheets_replace_each_other_in_any_order(spark, scratch_dir, order):
    sheets = {"": NORTH, "-v2": NORTH_2, "-v3": NORTH_3}
    landing, state, checkpoint = (os.path.join(scratch_dir, n) for n in ("landing", "state", "checkpoint"))
    os.makedirs(landing)

    def deliver(name: str, rows: list[tuple]) -> None:
        write(os.path.join(landing, name), {i: [None, c1, c2] for i, (c1, c2) in enumerate(rows)})
        start_revisions_stream(spark, landing, state, checkpoint).awaitTermination()

    deliver("south.xlsx", SOUTH)
    for edition in order:
        deliver(f"north{edition}.xlsx", sheets[edition])
    assert totals(population_wide_revised(spark, state)) == {6001: 33 + 300}
    compact_revisions_state(spark, state)
    assert totals(population_wide_revised(spark, state)) == {6001: 33 + 300}
    # An edition without any area still takes the place of the one before.
    deliver("south-v2.xlsx", EMPTY)
    assert totals(population_wide_revised(spark, state)) == {6001: 33}


def test_revision_effects_equal_two_full_runs(spark):
    first = spark.createDataFrame(cells("north.xlsx", NORTH) + cells("south.xlsx", SOUTH), CELLS)
    later = [(*r, 3) for r in cells("north.xlsx", NORTH_3)] + [(*r, 2) for r in cells("north.xlsx", NORTH_2)]
    later += [(*r, 2) for r in cells("west.xlsx", sheet({"06009": (1, 1, 1)}))] + [(*r, 2) for r in cells("south.xlsx", SOUTH)]
    again = spark.createDataFrame(later, f"{CELLS}, edition long")
    got = {(r["department_id"], r["band"]): tuple(r)[2:] for r in revisions.revision_effects(first, again).collect()}

    def people(rows) -> dict:
        return {(r["department_id"], r["band"]): r["people"] for r in census.people_by_band(census.census_tidy(rows)).collect()}

    before, after = people(first), people(revisions.current_cells(first, again))
    assert got == {
        k: (before.get(k, 0), after.get(k, 0), after.get(k, 0) - before.get(k, 0))
        for k in {*before, *after}
        if before.get(k, 0) != after.get(k, 0)
    }
    assert got[(6009, "total")] == (0, 3, 3) and got[(6002, "0-4")] == (4, 0, -4)


def test_codes_are_linked_by_name_within_a_province(spark):
    tidy = spark.createDataFrame(
        [(94015, " Puerto\u00a0 Sur ", 1, 5), (94015, None, 2, 6), (6001, "Uno", 1, 1), (7001, "puerto sur", 1, 1)],
        "department_id long, department string, age long, people long",
    )
    registry = spark.createDataFrame([(94014001, "PUERTO SUR"), (94014002, "Otro"), (6001001, "Uno")], "locality_id long, department string")
    centres = spark.createDataFrame(
        [("a", 0, 94, 94014, "Puerto Sur"), ("a", 1, 6, None, " uno "), ("a", 2, 94, None, "Puerto Sur"), ("a", 3, 6, None, None), ("a", 4, 2, None, "Comuna 3")],
        "source string, pos long, province_id long, department_id long, department string",
    )
    assert [tuple(r) for r in linkage.code_corrections(tidy, registry, centres).collect()] == [(94015, 94014, 11, 2, 1)]
    capital = spark.createDataFrame([(2003, "Comuna 3", 1, 1)], tidy.schema)
    repaired = {r["pos"]: (r["department_id"], r["candidates"]) for r in linkage.department_repair(tidy.union(capital), centres).collect()}
    # The census code 94015 counts as 94014, so the name stands for one department.
    assert repaired == {1: (6001, 1), 2: (94014, 1), 3: (None, 0), 4: (2000, 1)}


def test_contact_list_repairs_addresses_and_sets_others_aside(spark):
    mails = ["A@x.test,b@x.test.", "@x.test a@b@c.test;a@.x.test", "info", "a@X.test\u3000a@x.test", None, " . "]
    rows = [("f", i, 6001 if i else None, f"Centre {i}", m) for i, m in enumerate(mails)]
    pieces = directory.mail_pieces(spark.createDataFrame(rows, "source string, pos long, department_id long, name string, mail string"))
    assert sorted(map(tuple, directory.contact_list(pieces).collect())) == [("a@x.test", 2, 1, "Centre 0"), ("b@x.test", 1, 0, "Centre 0")]
    aside = pieces.where("NOT usable").select("pos", "mail").collect()
    assert sorted(map(tuple, aside)) == [(1, "@x.test"), (1, "a@.x.test"), (1, "a@b@c.test"), (2, "info")]


def test_nearest_distances_equal_all_pairs(spark):
    rng = random.Random(4)
    # Around the date line, at both poles, in two tight crowds and elsewhere.
    odd = [(0.0, 180.0), (0.0, -180.0), (0.1, -179.9), (90.0, 10.0), (90.0, -170.0), (-90.0, 0.0), (89.9, 100.0), (45.0, 0.0), (45.0, 0.0)]
    crowds = [(lat + rng.uniform(-1e-5, 1e-5), 20 + rng.uniform(-1e-5, 1e-5)) for lat in (10, 12) for _ in range(40)]
    spread = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(60)]
    places = odd + crowds + spread
    targets = odd[1:4:2] + crowds[:40] + spread[:9]

    def km(a, b):
        (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1, h)))

    schema = "latitude double, longitude double"
    got = {(r["latitude"], r["longitude"]): r["km"] for r in nearest_km(spark.createDataFrame(places, schema), spark.createDataFrame(targets, schema)).collect()}
    assert set(got) == set(places)
    for place, found in got.items():
        assert found == pytest.approx(min(km(place, t) for t in targets), abs=1e-7)
    assert nearest_km(spark.createDataFrame(places, schema), spark.createDataFrame([], schema)).collect() == []


def test_reports_come_from_files_under_their_own_headers(spark, scratch_dir):
    folders = [os.path.join(scratch_dir, n) for n in ("directory", "registry", "census")]
    for folder in folders:
        os.makedirs(folder)
    with open(os.path.join(folders[0], "centros.csv"), "w", encoding="utf-8") as f:
        f.write("Capacidad,Mail ,Nombre,Otra,ID_DEPTO,Provincia,ID_PROV\n150,a@uno.test,Centro,x,6001,Norte,6\n,,Otro,,6001,Norte,6\n")
    header = list(config.REGISTRY_HEADERS.values())
    school = {"Cueanexo": 1, "Código de localidad": 6001001, "Común": "1", "Primario": "1"}
    write(os.path.join(folders[1], "padron.xlsx"), {6: [*header, "Sobra"], 7: [school.get(h) for h in header]})
    write(os.path.join(folders[2], "censo.xlsX"), {i: [None, c1, c2] for i, (c1, c2) in enumerate(NORTH)})
    got = {r["department_id"]: r.asDict() for r in jobs.reports_from_deliveries(spark, *folders).collect()}
    assert set(got) == {6001, 6002}
    assert [got[6001][c] for c in ("province", "primaries", "pop_primary", "large_centres", "schools", "centres", "pop_total", "domain")] == ["Norte", 1, 2, 1, 1, 2, 6, "uno"]
    assert [got[6002][c] for c in ("schools", "centres", "domain")] == [0, 0, None]
    write(os.path.join(folders[1], "padron.xlsx"), {6: header[1:], 7: [school.get(h) for h in header[1:]]})
    with pytest.raises(Exception, match="header lacks"):
        jobs.reports_from_deliveries(spark, *folders)


def test_contact_list_job_writes_the_rejects(spark):
    path = new_folder(spark, "rejects")
    jobs.centre_contact_list_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), path)
    rejects = spark.read.parquet(path)
    assert rejects.columns == ["source", "pos", "piece"] and rejects.count() > 0
