"""A tiny hand-built marketplace with hand-derived answers (all values made up for the tests).

Times are in 2017.  Odd rows are deliberate: an order without a customer record (o5),
items of an unknown order (o9), an unknown product and seller, a zero price, a review
without a date, a review id reused on another order, and a carrier handover before
approval.
"""

import datetime as dt
from decimal import Decimal

from emporium.sources.raw import SCHEMAS


def t(s):
    return dt.datetime.fromisoformat(f"2017-{s}") if s else None


def money(x):
    return Decimal(x) if x is not None else None


CUSTOMERS = [("c1", "u1", "01001", "alpha", "SP"), ("c2", "u1", "01002", "beta", "SP"),
             ("c3", "u2", "01003", "gamma", "RJ"), ("c4", "u3", "01004", "delta", "RJ"),
             ("c5", "u4", "01005", "alpha", "MG"), ("c6", "u5", "01006", "beta", "MG")]
ORDERS = [
    ("o1", "c1", "delivered", t("01-10 10:59"), t("01-10 11:01"), t("01-11 09:00"), t("01-15 08:00"), t("01-20 00:00")),
    ("o2", "c2", "delivered", t("02-01 23:59"), t("02-03 10:00"), t("02-03 07:30"), t("02-10 14:00"), t("02-10 00:00")),
    ("o3", "c3", "delivered", t("01-20 08:00"), None, t("01-21 08:00"), None, t("01-30 00:00")),
    ("o4", "c4", "canceled", t("03-05 12:00"), None, None, None, t("03-20 00:00")),
    ("o5", "c9", "delivered", t("01-25 09:00"), t("01-25 09:30"), t("01-26 09:00"), t("01-28 09:00"), t("02-05 00:00")),
    ("o6", "c6", "delivered", t("04-02 10:00"), t("04-02 10:10"), t("04-03 10:00"), t("04-09 00:00"), t("04-09 00:00")),
]
ITEMS = [("o1", 1, "p1", "s1", t("01-12 00:00"), money("100.00"), money("10.00")),
         ("o1", 2, "p2", "s2", t("01-12 00:00"), money("50.00"), money("5.00")),
         ("o2", 1, "p1", "s1", t("02-04 00:00"), money("0.00"), money("8.00")),
         ("o3", 1, "p3", "s2", t("01-22 00:00"), money("30.00"), money("6.00")),
         ("o5", 1, "p9", "s9", t("01-26 00:00"), money("20.00"), money("2.00")),
         ("o9", 1, "p1", "s1", t("01-26 00:00"), money("99.00"), money("9.00"))]
PAYMENTS = [("o1", 1, "credit_card", 3, money("82.50")), ("o1", 2, "voucher", 1, money("82.50")),
            ("o2", 1, "voucher", 1, money("2.50")), ("o2", 2, "voucher", 1, money("2.50")),
            ("o2", 3, "boleto", 1, money("3.00"))]
REVIEWS = [("r1", "o1", "2", None, None, t("01-16 00:00"), None),
           ("r2", "o1", "5", None, None, t("01-18 00:00"), None),
           ("r3", "o2", "4", None, None, t("02-11 00:00"), None),
           ("r4", "o2", "1", None, None, None, None),
           ("r3", "o4", "1", None, None, t("03-21 00:00"), None)]
PRODUCTS = [("p1", "livros", None, None, None, None, 10, 2, 15),
            ("p2", "outros", None, None, None, None, 5, 5, None),
            ("p3", None, None, None, None, None, 1, 1, 1)]
TRANSLATION = [("livros", "books")]
SELLERS = [("s1", "02001", "alpha", "SP"), ("s2", "02002", "beta", "RJ")]
GEO = [("01001", -23.5, -46.6, "São Paulo", "SP")]

TABLES = {
    "shoppers": CUSTOMERS, "purchases": ORDERS, "order_items": ITEMS, "payments": PAYMENTS, "reviews": REVIEWS,
    "products": PRODUCTS, "category_translation": TRANSLATION, "merchants": SELLERS, "geolocation": GEO,
}


def write_tables(spark, folder: str) -> str:
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
