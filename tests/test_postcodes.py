"""Similar texts and repaired postcodes agree with a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from dosemart.operators import similar_texts
from dosemart.plans import postcodes
from tests.conftest import tables


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_similar_texts_are_all_found(spark, edits):
    some = random.Random(edits)
    sides = [{"".join(some.choices("abé", k=some.randrange(7))) for _ in range(60)} for _ in range(2)]
    sides[0].add("a" * 3000)
    frames = [spark.createDataFrame([(t,) for t in [*side, *side, None]], "name string") for side in sides]
    want = {(a, b, _edits(a, b)) for a in sides[0] for b in sides[1] if abs(len(a) - len(b)) <= edits and _edits(a, b) <= edits}
    got = [tuple(r) for r in similar_texts(*frames, edits).collect()]
    assert len(got) == len(want) and set(got) == want


def _repaired(centres, communes):
    """centres: (id, com_cp, com_nom); communes: (code_postal, nom_commune_complet)."""
    codes = {cp for cp, _ in communes if cp is not None}
    places = {(cp, name.lower()) for cp, name in communes if None not in (cp, name)}
    out, seen = [], {}
    for i, com_cp, com_nom in centres:
        if com_cp in codes or (com_cp or "").startswith("99"):
            continue
        cp, name = com_cp and com_cp.split(".")[0].strip(" "), com_nom and com_nom.lower()
        if (cp, name) not in seen:
            costs = {} if cp not in codes else {cp: 0}
            for code, place in places if cp not in codes else ():
                cost = (0 if cp is None else _edits(cp, code)) + (0 if name is None else _edits(name, place))
                costs[code] = min(cost, costs.get(code, cost))
            least = min(costs.values(), default=9)
            best = [code for code, cost in costs.items() if cost == least]
            seen[cp, name] = (best[0], least) if least <= 2 and len(best) == 1 else (None, None)
        out.append((i, com_cp, *seen[cp, name]))
    return sorted(out)


def _check(spark, centres, communes):
    got = postcodes.repair_centre_postcodes(
        spark.createDataFrame(centres, "id long, com_cp string, com_nom string"),
        spark.createDataFrame(communes * 2, "code_postal string, nom_commune_complet string"))
    assert sorted(map(tuple, got.collect())) == _repaired(centres, communes)


def test_damaged_postcodes(spark):
    # Made up for the test: each centre's postcode or commune is damaged in another way.
    communes = [("01000", "Bourg"), ("13001", "Marseille"), ("13002", "Marseille"), ("75001", "Élancourt"),
                ("20000", "Ajaccio"), ("31000", None), (None, "Nulle Part"), ("69001", "Lyon"), ("69100", "Lyon")]
    centres = [("01000", "Bourg"), ("1000", "Bourg"), ("01000.0", "other"), (" 01000", None), ("1300", "Marseille"),
               (None, "Marseille"), (None, "élancour"), (None, "Elancur"), ("7501", "ÉLANCOURT"), ("99123", "Bourg"),
               (None, None), ("2000", None), ("", "Ajaccio"), ("3100", "x"), ("31000.", "x"), ("6910", "Lyon"),
               (None, "Nulle Part"), ("20", "Ajacio"), ("x" * 5000, "Lyon"), ("6900", "L" * 5000)]
    _check(spark, [(i, *c) for i, c in enumerate(centres + centres)], communes)


def test_a_single_or_no_postcode(spark):
    centres = [(1, None, None), (2, "x", None), (3, None, "bourg")]
    _check(spark, centres, [("01000", "Bourg"), ("02000", None)])
    _check(spark, centres, [(None, "Bourg")])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_repaired_postcodes_of_the_tables(spark, folder):
    path = tables(folder)
    centres = [tuple(r) for r in spark.read.parquet(f"{path}/centres.parquet").select("id", "com_cp", "com_nom").collect()]
    communes = [tuple(r) for r in spark.read.parquet(f"{path}/communes.parquet")
                .select("code_postal", "nom_commune_complet").distinct().collect()]
    got = postcodes.run_repair_centre_postcodes(spark, path)
    assert sorted(map(tuple, got.collect())) == _repaired(centres, communes)
