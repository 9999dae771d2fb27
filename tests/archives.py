"""Build small feed archives on disk for tests (all content is made up)."""

from __future__ import annotations

import io
import zipfile


def inner_zip(members: dict[str, str | bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, content in members.items():
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, content.encode("utf-8") if isinstance(content, str) else content)
    return buf.getvalue()


def write_archive(path: str, entries: dict[str, dict | str | bytes]) -> str:
    """``entries`` maps outer names to a member dict (a retailer ZIP) or raw content."""
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as zf:
        for name, content in entries.items():
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            elif isinstance(content, dict):
                zf.writestr(name, inner_zip(content))
            else:
                zf.writestr(name, content.encode("utf-8") if isinstance(content, str) else content)
    return path


MERCHANTS_1 = "id_comercio|id_bandera|comercio_bandera_nombre|comercio_extra\n1.0|1|Alfa|x\n1|2|Alfa Express|y\n"
BRANCHES_1 = (
    "id_comercio|id_bandera|id_sucursal|sucursales_nombre|sucursales_tipo|sucursales_calle|"
    "sucursales_numero|sucursales_localidad\n1|1|10.0|Centro|Super|Calle Uno|0120|Pueblo\n"
)
PRICES_1 = (
    "id_comercio|id_bandera|id_sucursal|id_producto|productos_ean|productos_descripcion|productos_marca|"
    "productos_precio_lista|productos_precio_referencia|productos_precio_unitario_promo1\n"
    "1|1|10|p1|7790000000011.0|Leche Entera 1L|Marca|100.00|120|90\n"
    "1|1|10|p2|7790000000028|\"Café | Molido\"|Marca| 50.25 |NA|\n"
    "\n"
    "1|2|20|p1|7790000000011|\"Leche \"\"Entera\"\"\nlarga\"|Marca|12,5|inf|\n"
    "1|1|11|p1|7790000000011|Leche Entera 1L\n"
)
# Columns in another order, padded upper-case header, and a price file with a BOM and CRLF.
MERCHANTS_2 = " ID_BANDERA | COMERCIO_BANDERA_NOMBRE | ID_COMERCIO \r\n1|Beta|007\r\n"
PRICES_2 = (
    "﻿productos_ean| ID_COMERCIO |id_bandera|id_sucursal|productos_precio_lista\r\n"
    "7790000000011|007|1|1|80\r\n"
    "7790000000028|007|1|1|nan\r\n"
)
STALE_PRICES = "productos_ean|id_comercio|id_bandera|id_sucursal|productos_precio_lista\n999|1|1|1|1\n"


def good_archive(path: str) -> str:
    return write_archive(
        path,
        {
            "LEEME.txt": "Archivo de prueba.",
            "anexos/": b"",
            "cadena_001.zip": {
                "comercio.csv": MERCHANTS_1,
                "comercio_sucursales.csv": BRANCHES_1,
                "PRODUCTOS.CSV": PRICES_1,
                "productos_2.csv": STALE_PRICES,
            },
            "cadena_002.zip": {
                "leeme.pdf": b"%PDF-1.4 made up",
                "Comercio.csv": MERCHANTS_2,
                "comercio_2/productos.csv": PRICES_2,
            },
            "VIEJO.ZIP": {"productos.csv": STALE_PRICES},
        },
    )
