"""Catalogue validation, USD pricing, the latest rate and product merges."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np

from conftest import data_dir
from teranga import schemas
from teranga.operators import catalog
from teranga.sources.tables import read_table


def lines(spark, rows):
    full = [(i, dt.date(2024, 3, 17), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, schemas.CATALOGUE_LINES)


def rates(spark, rows):
    return spark.createDataFrame(rows, schemas.RATES)


def test_price_rounding_ties(spark):
    df = spark.createDataFrame([(Decimal(p),) for p in ("5500", "7500", "18500", "185000")], "prix_xof decimal(15,2)")
    got = [r[0] for r in df.select(catalog.price_in_usd(df.prix_xof, catalog.F.lit(0.00167))).collect()]
    assert got == [Decimal("9.18"), Decimal("12.52"), Decimal("30.90"), Decimal("308.95")]


def test_latest_rate_pair_ties_and_default(spark):
    t = dt.datetime(2024, 3, 1, 10, 0)
    rows = [
        ("XOF", "USD", Decimal("0.001650"), t, "a"),
        ("XOF", "USD", Decimal("0.001660"), t, "b"),
        ("XOF", "usd", Decimal("0.001700"), t + dt.timedelta(days=1), "c"),
        ("XOF", "EUR", Decimal("0.001524"), t + dt.timedelta(days=2), "d"),
    ]
    got = catalog.latest_rate(rates(spark, rows)).collect()
    assert [(r.taux, r.timestamp_collecte, r.is_default) for r in got] == [(Decimal("0.001660"), t, False)]
    none = catalog.latest_rate(rates(spark, rows[2:])).collect()
    assert [(r.taux, r.timestamp_collecte, r.is_default) for r in none] == [(Decimal("0.001670"), None, True)]


def test_cell_validation(spark):
    # Deliberately malformed catalogue cells, made up for the test.
    rows = [
        ("P1", "Nom", "Cat", "18 500", "10", "F", "2024-01-01"),
        ("P2", "Nom", "Cat", " 8282 ", "12.0", "F", "11/11/2023"),
        ("P3", "Nom", "Cat", "-300", "rupture", "F", "2023-02-30"),
        ("P4", "Nom", "Cat", "sur devis", "", "F", None),
        ("P5", "", "Cat", "100.5", "-5", "", ""),
        (" P6", "N" * 256, "Cat", "99999999999999.99", " 7 ", "F", "2024-02-29"),
        ("P7", "Nom", None, "1234567890123.99", None, None, "2024-02-29"),
    ]
    got = {r.ligne: r for r in catalog.validate_catalog_lines(lines(spark, rows)).collect()}
    assert got[0].prix_xof is None and "bad_prix_xof" in got[0].reasons
    assert got[1].prix_xof == Decimal("8282.00") and got[1].stock == 12 and got[1].date_ajout is None
    assert got[1].reasons == ["bad_date_ajout"]
    assert got[2].prix_xof == Decimal("-300.00") and sorted(got[2].reasons) == ["bad_date_ajout", "bad_stock"]
    assert got[3].reasons == ["bad_prix_xof"] and got[3].stock is None
    assert got[4].nom is None and got[4].fournisseur is None and got[4].reasons == ["missing_nom"] and got[4].stock == -5
    assert got[5].produit_id == " P6" and sorted(got[5].reasons) == ["bad_prix_xof", "nom_too_long"] and got[5].stock == 7
    assert got[6].is_valid and got[6].prix_xof == Decimal("1234567890123.99")
    assert [r.is_valid for r in got.values()] == [len(r.reasons) == 0 for r in got.values()]


def test_merge_keeps_first_date_and_overwrites_nulls(spark):
    # Made-up products and catalogue lines for the test.
    stored = spark.createDataFrame(
        [
            ("P1", "Old", "Cat", Decimal("100"), Decimal("0.17"), 5, "Sup", dt.date(2023, 1, 1), dt.datetime(2023, 1, 1, 2)),
            ("P2", "Keep", "Cat", Decimal("200"), None, None, None, None, dt.datetime(2023, 1, 1, 2)),
        ],
        schemas.PRODUCTS,
    )
    file_lines = lines(
        spark,
        [
            ("P1", "New", "Cat2", "7500", "3", None, "2024-02-01"),
            ("P3", "First", "Cat", "5500", "1", "S", "2024-01-01"),
            ("P3", "Second", "Cat", "18500", "2", "S", "2024-02-02"),
        ],
    )
    rate = rates(spark, [("XOF", "USD", Decimal("0.001670"), dt.datetime(2024, 3, 1), "x")])
    merged, priced, rejected = catalog.merge_night(stored, file_lines, rate, "2024-03-17", "2024-03-17 02:00:00")
    got = {r.produit_id: r for r in merged.collect()}
    assert rejected.count() == 0 and priced.count() == 3
    assert (got["P1"].nom, got["P1"].fournisseur, got["P1"].date_ajout, got["P1"].prix_usd) == ("New", None, dt.date(2023, 1, 1), Decimal("12.52"))
    assert got["P1"].date_maj == dt.datetime(2024, 3, 17, 2)
    assert got["P2"] == stored.where("produit_id = 'P2'").collect()[0]
    assert (got["P3"].nom, got["P3"].date_ajout, got["P3"].prix_usd) == ("Second", dt.date(2024, 1, 1), Decimal("30.90"))
    again, _, _ = catalog.merge_night(merged, file_lines, rate, "2024-03-17", "2024-03-17 02:00:00")
    assert sorted(again.collect()) == sorted(merged.collect())


def _brute_force_replay(products, valid_lines, rate_rows):
    """Apply nights one after another in plain Python, as the nightly batch does."""
    pair = [(r.timestamp_collecte, r.taux) for r in rate_rows if r.devise_source == "XOF" and r.devise_cible == "USD"]
    table = {p.produit_id: p.asDict() for p in products}
    for line in sorted(valid_lines, key=lambda r: (r.jour_fichier, r.ligne)):
        run = dt.datetime.combine(line.jour_fichier, dt.time(2, 0))
        before = [p for p in pair if p[0] <= run]
        rate = max(before)[1] if before else Decimal("0.00167")
        usd = Decimal(str(np.rint(float(line.prix_xof) * float(rate) * 100) / 100)).quantize(Decimal("0.01"))
        row = table.get(line.produit_id)
        date_ajout = row["date_ajout"] if row is not None else line.date_ajout
        table[line.produit_id] = {
            "produit_id": line.produit_id,
            "nom": line.nom,
            "categorie": line.categorie,
            "prix_xof": line.prix_xof,
            "prix_usd": usd,
            "stock": line.stock,
            "fournisseur": line.fournisseur,
            "date_ajout": date_ajout,
            "date_maj": run,
        }
    return table


def test_upsert_products_equals_a_night_by_night_replay(spark):
    tables = os.path.join(data_dir(), "sf0.01")
    products = read_table(spark, tables, "produits")
    all_lines = read_table(spark, tables, "catalogue_lignes")
    rate_df = read_table(spark, tables, "taux_change")
    got = {r.produit_id: r.asDict() for r in catalog.upsert_products(products, all_lines, rate_df).collect()}
    want = _brute_force_replay(products.collect(), catalog.valid_catalog_lines(all_lines).collect(), rate_df.collect())
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == row, key


def test_cells_that_end_in_a_line_break_are_not_accepted(spark):
    # Made-up catalogue lines.
    cells = [("100\n", "5", "2024-01-05"), ("100", "5", "2024-01-05\n"), ("100", "5\n", "2024-01-05"), ("100", "5", "2024-01-05")]
    lines = spark.createDataFrame(
        [(k, dt.date(2024, 1, 7), f"P{k}", "nom", "cat", price, stock, "f", day) for k, (price, stock, day) in enumerate(cells)],
        "ligne long, jour_fichier date, produit_id string, nom string, categorie string, prix_xof string, stock string, fournisseur string, date_ajout string",
    )
    got = {r.ligne: (r.is_valid, r.prix_xof, r.stock, r.date_ajout) for r in catalog.validate_catalog_lines(lines).collect()}
    assert got[3][0] and got[0][1] is None and got[1][3] is None and got[2][2] is None
