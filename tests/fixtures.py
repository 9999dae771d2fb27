"""Small hand-made snapshot tables (invented rows) exercising the query rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gondola.schema import PRICES_SCHEMA

# Made-up merchants: a duplicate row, two banners sharing a name, a NULL name.
MERCHANT_ROWS = [
    ("1", "1", "Alfa"),
    ("1", "2", "Alfa Express"),
    ("2", "1", "Beta"),
    ("2", "1", "Beta"),
    ("3", "1", "Beta"),
    ("4", "1", None),
    ("5", "1", "Gamma"),
]

A, B, C, E = "7790000000011", "7790000000028", "0000000000031", "0000000000048"

# Made-up price lines: zero, negative and NULL prices, an orphan merchant,
# a NULL EAN, a promotion and description variants.
PRICE_ROWS = [
    (A, "1", "1", "10", 100.00, "Leche Entera 1L", 5.00),
    (A, "1", "1", "11", 90.50, "Leche Entera 1L", None),
    (B, "1", "1", "10", 50.25, "Café Molido", None),
    (B, "1", "1", "11", 60.00, "Café Molido", None),
    (A, "1", "2", "20", 95.00, "LECHE ENTERA 1L", None),
    (B, "1", "2", "20", 0.0, "Café Molido", None),
    (A, "2", "1", "30", 80.00, "Leche Entera 1L", None),
    (A, "2", "1", "31", 85.00, "Leche entera 1 lt", None),
    (B, "3", "1", "40", 55.00, "Cafe Molido", None),
    (A, "4", "1", "50", 70.75, "Leche Entera 1L", None),
    (B, "4", "1", "50", 70.00, "Café Molido", None),
    (A, "5", "1", "60", -1.0, "Leche Entera 1L", None),
    (B, "5", "1", "60", None, "Café Molido", None),
    (A, "9", "1", "90", 1.00, "Leche Entera 1L", None),
    (None, "1", "1", "10", 10.00, "Leche suelta", None),
    (C, "1", "1", "10", 20.00, "Jugo 100% naranja", None),
    (E, "1", "1", "10", None, "Jugo 1000 ml", None),
]


def merchants(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        MERCHANT_ROWS, "id_comercio string, id_bandera string, comercio_bandera_nombre string"
    )


def prices(spark: SparkSession) -> DataFrame:
    rows = [(ean, c, b, s, p, None, d, promo, None) for ean, c, b, s, p, d, promo in PRICE_ROWS]
    return spark.createDataFrame(rows, PRICES_SCHEMA)
