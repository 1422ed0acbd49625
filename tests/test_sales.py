"""USD values, sales per product, pseudonyms and payment bursts on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import rows_of
from teranga import schemas
from teranga.operators import bursts, pseudonyms, sales


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-02-{text}")


def payments(spark, *rows: dict):
    usual = {"montant": Decimal("100.00"), "statut": "SUCCESS", "timestamp_transaction": at("01 10:00")}
    filled = [{**dict.fromkeys(schemas.PAYMENTS.names), **usual, "transaction_id": str(i), **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row[name] for name in schemas.PAYMENTS.names) for row in filled], schemas.PAYMENTS)


def test_payment_takes_the_newest_earlier_rate(spark):
    rate = lambda taux, time, to="USD": ("XOF", to, Decimal(taux), at(time), None)
    rates = spark.createDataFrame(
        [rate("0.002", "01 10:00"), rate("0.003", "01 10:00"), rate("0.003", "01 10:00"), rate("0.004", "01 10:30"), rate("9", "01 10:10", "usd")],
        schemas.RATES,
    )
    times = ["01 09:59:59", "01 10:00", "01 10:29:59.999999", "01 10:30", "20 00:00"]
    paid = payments(spark, *[{"timestamp_transaction": at(t), "montant": Decimal("7500")} for t in times])
    got = {r["transaction_id"]: (r["taux"], r["rate_time"], r["montant_usd"]) for r in sales.payments_in_usd(paid, rates).collect()}
    three, four = (Decimal("0.003000"), at("01 10:00"), Decimal("22.50")), (Decimal("0.004000"), at("01 10:30"), Decimal("30.00"))
    assert got == {"0": (Decimal("0.001670"), None, Decimal("12.52")), "1": three, "2": three, "3": four, "4": four}


def test_payments_without_any_rate_take_the_default(spark):
    got = sales.payments_in_usd(payments(spark, {}), spark.createDataFrame([], schemas.RATES)).collect()
    assert [(r["taux"], r["rate_time"]) for r in got] == [(Decimal("0.001670"), None)]


def test_product_sales_lists_unsold_and_unknown_products(spark):
    product = lambda key: (key, f"name {key}", None, Decimal(1), None, 5, None, None, None)
    products = spark.createDataFrame([product("A"), product("B")], schemas.PRODUCTS)
    paid = payments(
        spark, {"produit_id": "A"}, {"produit_id": "A", "timestamp_transaction": at("02 08:00")}, {"produit_id": "a"}, {}, {"produit_id": "B", "statut": "success"}
    )
    got = {r["produit_id"]: tuple(r)[1:] for r in sales.product_sales(paid, products).collect()}
    assert got == {
        "A": (True, "name A", None, 5, 2, Decimal("200.00"), at("02 08:00")),
        "B": (True, "name B", None, 5, 0, Decimal("0.00"), None),
        "a": (False, None, None, None, 1, Decimal("100.00"), at("01 10:00")),
        None: (False, None, None, None, 1, Decimal("100.00"), at("01 10:00")),
    }


def test_pseudonyms_follow_the_secret_and_ignore_spaces_in_phones(spark):
    # Phone numbers, client ids and secrets are made up for this test.
    rows = [{"numero_telephone": "+221 00 1", "client_id": "c 1"}, {"numero_telephone": "+221001", "client_id": "c1"}, {}]
    table = payments(spark, *rows)
    hidden = pseudonyms.pseudonymised_payments(table, "made-up secret")
    one, two, none = hidden.orderBy("transaction_id").collect()
    assert one["telephone_pseudo"] == two["telephone_pseudo"] and one["client_pseudo"] != two["client_pseudo"]
    assert none["telephone_pseudo"] is None and none["client_pseudo"] is None
    assert rows_of(hidden.orderBy("transaction_id")) == rows_of(pseudonyms.pseudonymised_payments(table, "made-up secret").orderBy("transaction_id"))
    other = pseudonyms.pseudonymised_payments(table, "another").orderBy("transaction_id").first()
    assert other["telephone_pseudo"] != one["telephone_pseudo"] and other["client_pseudo"] != one["client_pseudo"]
    assert "made-up secret" not in hidden._jdf.queryExecution().toString()


def test_pseudonym_is_the_standard_keyed_digest(spark):
    import hashlib
    import hmac

    key = hashlib.sha256(b"client\0s").digest()
    got = pseudonyms.pseudonymised_payments(payments(spark, {"client_id": "é"}), "s").first()
    assert got["client_pseudo"] == hmac.new(key, "é".encode(), "sha256").hexdigest()


def test_late_payment_links_two_bursts_across_hours_and_batches(spark):
    paid = lambda *times: payments(spark, *[{"client_id": "c", "timestamp_transaction": at(t)} for t in times])
    first = bursts.hourly_pieces(paid("01 09:45", "01 09:55", "01 10:15", "01 10:25", "01 10:40", "01 10:40", "01 10:40", "01 10:55"))
    found = lambda pieces: sorted((r["burst_start"], r["burst_end"], r["n_payments"]) for r in bursts.join_pieces(pieces).collect())
    assert found(first) == [(at("01 10:40"), at("01 10:40"), 3)]
    late = bursts.hourly_pieces(paid("01 10:05"))
    assert found(first.unionByName(late)) == [(at("01 09:45"), at("01 10:25"), 5), (at("01 10:40"), at("01 10:40"), 3)]
    # A pause of exactly ten minutes still joins, one microsecond more does not.
    assert found(bursts.hourly_pieces(paid("01 23:55", "02 00:05", "02 00:15", "02 00:25:00.000001"))) == [(at("01 23:55"), at("02 00:15"), 3)]
