"""Table layouts of the price feed and of the published snapshot.

Feed files keep their own column names; these are the agreed interface between
retailers and the loader, so the published tables keep them too.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Identifier columns that the loader cleans (float-style '.0' suffix, 'nan').
ID_COLUMNS = ("id_comercio", "id_bandera", "id_sucursal", "id_producto", "productos_ean")

# Columns of the published prices table, in order (the price file allow-list).
PRICE_COLUMNS = (
    "productos_ean",
    "id_comercio",
    "id_bandera",
    "id_sucursal",
    "productos_precio_lista",
    "productos_precio_referencia",
    "productos_descripcion",
    "productos_precio_unitario_promo1",
    "productos_precio_unitario_promo2",
)

# Numeric columns of the prices table; parsed from text as plain decimals.
PRICE_VALUE_COLUMNS = (
    "productos_precio_lista",
    "productos_precio_referencia",
    "productos_precio_unitario_promo1",
    "productos_precio_unitario_promo2",
)

# Columns of the published branches table, in order (the branch file allow-list).
BRANCH_COLUMNS = (
    "id_comercio",
    "id_bandera",
    "id_sucursal",
    "sucursales_nombre",
    "sucursales_tipo",
    "sucursales_calle",
    "sucursales_numero",
)

# Merchant files keep every column they carry; these three are the ones queries use.
MERCHANT_KEY_COLUMNS = ("id_comercio", "id_bandera", "comercio_bandera_nombre")

# The raw fields of a price file as retailers publish them (all text).
RAW_PRICE_COLUMNS = (
    "id_comercio",
    "id_bandera",
    "id_sucursal",
    "id_producto",
    "productos_ean",
    "productos_descripcion",
    "productos_marca",
    "productos_precio_lista",
    "productos_precio_referencia",
    "productos_precio_unitario_promo1",
    "productos_precio_unitario_promo2",
)

RAW_BRANCH_COLUMNS = (
    "id_comercio",
    "id_bandera",
    "id_sucursal",
    "sucursales_nombre",
    "sucursales_tipo",
    "sucursales_calle",
    "sucursales_numero",
    "sucursales_localidad",
    "sucursales_latitud",
    "sucursales_longitud",
)

RAW_MERCHANT_COLUMNS = (
    "id_comercio",
    "id_bandera",
    "comercio_razon_social",
    "comercio_bandera_nombre",
    "comercio_bandera_url",
    "comercio_ultima_actualizacion",
)

# Lineage columns carried by every feed line.
LINEAGE_COLUMNS = ("line_id", "archive", "feed_date", "published_at", "inner_zip", "member_path")

# Keyword routing: which member of an inner ZIP feeds which table.
TABLE_PRICES = "prices"
TABLE_BRANCHES = "branches"
TABLE_MERCHANTS = "merchants"

PRICES_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in PRICE_VALUE_COLUMNS else T.StringType())
        for c in PRICE_COLUMNS
    ]
)

BRANCHES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BRANCH_COLUMNS])

RAW_PRICES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_PRICE_COLUMNS])
