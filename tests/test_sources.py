"""Catalogue CSV reading and message publishing to files."""

from __future__ import annotations

import datetime as dt
import json
import os

from teranga.operators import catalog
from teranga.sinks.writers import encode_messages, publish_messages
from teranga.sources.tables import read_catalog


def test_catalog_csv_keeps_cells_as_text(spark, work_dir):
    path = os.path.join(work_dir, "catalogue.csv")
    # A made-up catalogue file with padded, malformed and empty cells.
    with open(path, "w", encoding="utf-8") as f:
        f.write("produit_id,nom,categorie,prix_xof,stock,fournisseur,date_ajout\n")
        f.write('PRD-1,"Savon, noir",Beauté, 8282 ,12.0,Sup,2024-01-05\n')
        f.write("PRD-2,Riz,Alimentation,18 500,rupture,,11/11/2023\n")
        f.write("PRD-1,Savon,Electronique ,-300,,S,\n")
    lines = read_catalog(spark, path, "2024-03-17")
    rows = sorted(lines.collect(), key=lambda r: r.ligne)
    assert [r.produit_id for r in rows] == ["PRD-1", "PRD-2", "PRD-1"]
    assert rows[0].nom == "Savon, noir" and rows[0].prix_xof == " 8282 " and rows[2].categorie == "Electronique "
    assert all(r.jour_fichier == dt.date(2024, 3, 17) for r in rows)
    judged = sorted(catalog.validate_catalog_lines(lines).collect(), key=lambda r: r.ligne)
    assert [r.is_valid for r in judged] == [True, False, True]
    assert sorted(judged[1].reasons) == ["bad_date_ajout", "bad_prix_xof", "bad_stock"]


def test_publish_to_files(spark, work_dir):
    # Made-up rows for the test.
    df = spark.createDataFrame([("k1", "a", None), ("k2", "b", 2)], "key string, x string, y int")
    messages = encode_messages(df, "key", ["x", "y"])
    target = os.path.join(work_dir, "topic")
    publish_messages(messages, {"path": target})
    got = sorted((r.key, json.loads(r.value)) for r in spark.read.json(target).collect())
    assert got == [("k1", {"x": "a", "y": None}), ("k2", {"x": "b", "y": 2})]
