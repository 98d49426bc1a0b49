"""The nightly run on a few hand-built workbooks: results, repeats and stops."""

import datetime as dt

import pytest

from comanda.operators.quality import QualityCheckFailed
from comanda.plans import nightly
from comanda.sources.sheets import NothingLandedError
from tests.test_delivered import sheets, text, workbook

FILES = "delivery_id long, file_name string, loaded_at timestamp, content binary"


def delivery(number, order_id, value):
    """Made-up workbook with one order, its sale and the employee who took it."""
    order = {"ID_Pedido": text(order_id), "Fecha_Pedido": text("2023-01-02"), "FK_ID_Sede": "><v>1</v>", "Sede": text("Centro"),
             "FK_ID_Producto": "><v>3</v>", "Producto": text("Combo"), "Cantidad": "><v>1</v>", "Subtotal_PEN": f"><v>{value}</v>",
             "FK_ID_Empleado": "><v>7.0</v>", "Estado_Pedido": text("Entregado"), "Metodo_Pago": text("Efectivo")}
    sale = {"ID_Venta": text(f"V{order_id}"), "FK_ID_Pedido": text(order_id), "Fecha_Venta": text("2023-01-02"), "Sede": text("Centro"),
            "FK_ID_Sede": "><v>1</v>", "FK_ID_Producto": "><v>3</v>", "Ingreso_Neto_PEN": f"><v>{value}</v>",
            "Ingreso_Bruto_PEN": f"><v>{value}</v>", "Metodo_Pago": text("Efectivo")}
    staff = {"ID_Empleado": text("7"), "Nombre": text("Ana"), "Apellido": text("Diaz"), "ID_Sede": "><v>1</v>", "Sede": text("Centro"),
             "Cargo": text("Cajero"), "Turno": text("Tarde (14-22h)")}
    content = workbook(sheets({4: order}, {4: sale}, {4: staff} if number == 0 else {}))
    return number, f"f{number}.xlsx", dt.datetime(2023, 1, 3 + number, 1), bytearray(content)


def test_the_job_fails_after_storing_its_report(spark, scratch):
    bad = [delivery(0, "P1", 10), delivery(1, "P1", 20)]  # one order id lands twice
    spark.createDataFrame(bad, FILES).write.parquet(f"{scratch}/in/workbooks.parquet")
    with pytest.raises(QualityCheckFailed, match="stg_orders.order_id:unique"):
        nightly.nightly_job(spark, f"{scratch}/in", f"{scratch}/out")
    report = nightly.published_model(spark, f"{scratch}/out", "checks", "quality")
    assert report.count() == 90 and report.where("status = 'skipped'").count() == 78
    with pytest.raises(NothingLandedError):
        nightly.run_night(spark, spark.createDataFrame([], FILES), f"{scratch}/none")
