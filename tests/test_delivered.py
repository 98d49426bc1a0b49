"""Loading delivered workbooks: dates, odd numbers, errors and missing parts, on small hand-built files."""

import datetime as dt
import io
import zipfile
from decimal import Decimal

import pytest

from comanda.sources.delivered import load_workbooks
from comanda.sources.sheets import ORDERS, SALES, SHEETS, STAFF, NothingLandedError

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
STYLES = (
    f'<styleSheet xmlns="{NS}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>'
    '<numFmt numFmtId="166" formatCode="&quot;soles &quot;#,##0.00"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="166"/></cellXfs></styleSheet>'
)


def letters(i):
    return chr(65 + i) if i < 26 else "A" + chr(39 + i)


def text(value):
    return f't="inlineStr"><is><t xml:space="preserve">{value}</t></is>'


def workbook(sheets):
    """Made-up workbook; ``sheets`` maps a name to its headers and to {row number: {header: cell}}."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        names = list(sheets)
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{REL}"><sheets>' + "".join(
            f'<sheet name="{n}" r:id="r{i}"/>' for i, n in enumerate(names)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">' + "".join(
            f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(len(names))) + "</Relationships>")
        for i, (headers, rows) in enumerate(sheets.values()):
            rows = {2: {h: text(h) for h in headers}} | rows
            z.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{NS}"><sheetData>' + "".join(
                f'<row r="{n}">' + "".join(f'<c r="{letters(headers.index(h))}{n}" {c}</c>' for h, c in cells.items())
                + "</row>" for n, cells in rows.items()) + "</sheetData></worksheet>")
    return out.getvalue()


def sheets(orders=(), sales=(), staff=()):
    rows = {ORDERS.sheet: orders, SALES.sheet: sales, STAFF.sheet: staff}
    return {s.sheet: ([*reversed(s.headers), "Observaciones"], dict(rows[s.sheet])) for s in SHEETS}


def deliver(spark, folder, *files):
    at = dt.datetime(2024, 1, 2, 3)
    rows = [(i, "a.xlsx", at, bytearray(f)) for i, f in enumerate(files)]
    spark.createDataFrame(rows, "delivery_id long, file_name string, loaded_at timestamp, content binary").write.parquet(
        f"{folder}/workbooks.parquet")


def test_cells_keep_their_values(spark, scratch):
    legend = {"ID_Pedido": text("PED0"), "Cantidad": "><v>1</v>"}
    order = {
        "ID_Pedido": text("PED1 "), "Fecha_Pedido": 's="1"><v>44562</v>', "Cantidad": "><v>1.2E1</v>",
        "Precio_Unitario_PEN": 's="3"><v>19.900000000000002</v>', "Subtotal_PEN": 't="e"><v>#N/A</v>',
        "FK_ID_Empleado": "><v>9007199254740993</v>", "Tiempo_Preparacion_Min": "><f>7+0.5</f><v>7.5</v>",
        "Descuento_Pct": text("2.345"), "Mes": text("enero"), "Observaciones": text("x"),
    }
    timed = {"ID_Pedido": "><v>5000012.0</v>", "Fecha_Pedido": 's="2"><v>44562.5000001</v>'}
    sale = {"ID_Venta": text("V1"), "FK_ID_Pedido": text("PED1"), "Fecha_Venta": text("sin fecha")}
    file = workbook(sheets({3: legend, 4: order, 6: {"Cantidad": "><v>3</v>"}, 7: timed, 8: {"ID_Pedido": text("")}}, {5: sale}))
    deliver(spark, scratch, file, file)
    found = load_workbooks(spark, scratch, f"{scratch}/landing").orderBy("delivery_id", "sheet", "sheet_row").collect()
    assert [(r.delivery_id, r.sheet, r.sheet_row) for r in found] == [
        (i, s, n) for i in (0, 1) for s, n in (("PEDIDOS", 4), ("PEDIDOS", 7), ("VENTAS", 5))]
    first, second, third = found[:3]
    assert (first.order_id, first.order_date, first.quantity, first.unit_price) == ("PED1 ", "2022-01-01", 12, Decimal("19.90"))
    assert (first.subtotal, first.month, first.sale_id) == (None, None, None)
    assert (first.employee_id, first.preparation_time_min, first.discount_pct) == ("9007199254740993", 8, Decimal("2.35"))
    assert (second.order_id, second.order_date) == ("5000012", "2022-01-01 12:00:00")
    assert (third.sale_id, third.order_id, third.sale_date) == ("V1", "PED1", "sin fecha")
    landed = spark.read.parquet(f"{scratch}/landing/stg_orders")
    assert sorted(r.order_id for r in landed.collect()) == ["5000012", "5000012", "PED1 ", "PED1 "]
    assert landed.where("employee_id = 9007199254740993").count() == 2


@pytest.mark.parametrize("fault", ["sheet", "header"])
def test_incomplete_files_fail_the_load(spark, scratch, fault):
    parts = sheets()
    if fault == "sheet":
        del parts["VENTAS"]
    else:
        parts["VENTAS"][0].remove("ID_Venta")
    deliver(spark, scratch, workbook(parts))
    with pytest.raises(Exception, match="VENTAS is missing or lacks"):
        load_workbooks(spark, scratch)


def test_nothing_delivered_fails_the_load(spark, scratch):
    deliver(spark, scratch)
    with pytest.raises(NothingLandedError):
        load_workbooks(spark, scratch)
