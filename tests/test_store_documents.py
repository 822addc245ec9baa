import datetime as dt
from decimal import Decimal

import pytest

from tidemark.defaults import SYNCED_AT
from tidemark.operators.loads import LoadError
from tidemark.plans import store_documents as sd
from tidemark.sources.warehouse import Warehouse

RAW = "id string, collection string, document string"
PAYMENT = '{"paymentIntentId": "pi 1 ", "userId": "", "email": "", "amount": %s, "last4": 4242, "createdAt": "2025-03-04T05:06:07.123Z", "more": {"a": 1}}'
# Made-up documents, some of them deliberately broken.
ROWS = [
    ("a", "stripePayments", PAYMENT % "1999"), ("b", "stripePayments", PAYMENT % '"1999"'), ("c", "stripePayments", PAYMENT % "19.99"),
    ("d", "stripePayments", (PAYMENT % "5")[:60]), ("e", "stripePayments", None), ("f", "stripePayments", "[1]"), ("g", "stripePayments", "{}"),
    ("h", "companies", '{"name": "Acme", "ownerId": null, "updatedAt": 5, "createdAt": "soon"}'), ("i", "users", '{"name": "x"}'),
]


def test_documents_become_typed_rows_and_unreadable_ones_are_set_aside(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert sd.store_documents(wh, spark.createDataFrame(ROWS, RAW), SYNCED_AT) == {"stripePayments": 3}
    got = {r.id: r for r in sd.loaded_documents(wh).collect()}
    assert sorted(got) == ["a", "b", "c", "g", "h"]
    assert {k: got[k].amount for k in "abcg"} == {"a": 1999, "b": None, "c": None, "g": None}
    a = got["a"]
    assert (a.table_name, a.payment_intent_id, a.user_id, a.email, a.last4) == ("payments", "pi 1 ", None, "", None)
    assert a.created_at == dt.datetime(2025, 3, 4, 5, 6, 7, 123000)
    assert (got["h"].name, got["h"].owner_id, got["h"].updated_at, got["h"].created_at) == ("Acme", None, None, None)
    assert sorted(r.id for r in wh.read("unreadable_documents").collect()) == ["d", "e", "f"]


def test_repeated_ids_refuse_a_collection_and_an_empty_one_keeps_its_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    sd.store_documents(wh, spark.createDataFrame(ROWS, RAW), SYNCED_AT)
    sd.store_documents(wh, spark.createDataFrame([("z", "companies", '{"name": "New"}')], RAW), SYNCED_AT)
    assert wh.read("payments").count() == 4 and [r.id for r in wh.read("companies").collect()] == ["z"]
    with pytest.raises(LoadError):
        sd.store_documents(wh, spark.createDataFrame([ROWS[0], ROWS[0]], RAW), SYNCED_AT)
    assert wh.read("payments").count() == 4


def test_payments_that_differ_from_their_orders(spark):
    orders = spark.createDataFrame([
        ("one", "paid", 10.005), ("two", "published", 5.0), ("two", "paid", 7.5), ("late", "paid", 3.0), ("open", "pending", 9.0), (None, "paid", 2.0), (None, "paid", None)],
        "stripe_payment_id string, payment_status string, price double")
    payments = spark.createDataFrame([
        ("one", "completed", 1001), ("two", "completed", 500), ("two", "completed", 1000), ("open", "completed", 900), ("late", "failed", 300), (None, "completed", None)],
        "payment_intent_id string, payment_status string, amount int")
    got = {r.reference: tuple(r)[1:] for r in sd.reconcile_payments(orders, payments).collect()}
    money = lambda *x: tuple(Decimal(v).quantize(Decimal("0.01")) for v in x)
    assert got == {"two": (2, 2, *money("12.5", "15", "2.5")), "late": (1, 0, *money(3, 0, -3)),
                   "open": (0, 1, *money(0, 9, 9)), None: (2, 1, *money(2, 0, -2))}
