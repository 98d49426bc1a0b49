"""The workbook reader on a small hand-built .xlsx using shared strings and skipped cells."""

import io
import os
import zipfile

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_workbook(path):
    # Made-up staff rows for the test: a title row, the header row, a legend row and two records.
    strings = ["EMPLEADOS", "ID_Empleado", "Nombre", "Apellido", "Sede", "Ana", "Sede Norte", "Leyenda"]
    sheet = (
        f'<worksheet xmlns="{NS}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" t="s"><v>2</v></c><c r="C2" t="s"><v>3</v></c>'
        '<c r="D2" t="s"><v>4</v></c><c r="E2" t="inlineStr"><is><t>ID_Sede</t></is></c></row>'
        '<row r="3"><c r="B3" t="s"><v>7</v></c></row>'
        '<row r="4"><c r="A4"><v>7.0</v></c><c r="B4" t="s"><v>5</v></c><c r="D4" t="s"><v>6</v></c>'
        '<c r="E4"><v>3</v></c></row>'
        '<row r="6"><c r="A6" t="str"><v>000000000012</v></c><c r="C6" t="inlineStr"><is><t>Ruiz </t></is></c></row>'
        '</sheetData></worksheet>'
    )
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{NS}" xmlns:r="{REL}"><sheets>'
                           f'<sheet name="EMPLEADOS" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                                      'relationships"><Relationship Id="rId7" Type="x" '
                                      'Target="worksheets/sheet9.xml"/></Relationships>',
        "xl/worksheets/sheet9.xml": sheet,
        "xl/sharedStrings.xml": f'<sst xmlns="{NS}">' + "".join(f"<si><t>{s}</t></si>" for s in strings)
                                + "</sst>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    with open(path, "wb") as f:
        f.write(buf.getvalue())


def test_file_listing_reads_metadata_and_fails_when_empty(spark, scratch):
    import pytest

    from comanda.sources.files import file_listing
    from comanda.sources.sheets import NothingLandedError

    with pytest.raises(NothingLandedError):
        file_listing(spark, scratch)
    build_workbook(os.path.join(scratch, "empleados_1.xlsx"))
    rows = file_listing(spark, scratch).collect()
    assert [r.file_name for r in rows] == ["empleados_1.xlsx"]
    assert rows[0].size_kb > 0


def test_landing_tables_are_created_typed_and_empty(spark):
    from comanda.sources.files import create_landing_tables

    create_landing_tables(spark, "landing_test")
    orders = spark.table("landing_test.stg_orders")
    assert orders.count() == 0
    assert dict(orders.dtypes)["unit_price"] == "decimal(10,2)"
    assert "fk_branch_id" not in spark.table("landing_test.stg_employees").columns
