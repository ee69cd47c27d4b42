"""File sources and sinks on small files built by the tests, odd rows included."""

from __future__ import annotations

import os
import zipfile
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from beneflux.sources import sinks

LINE_SCHEMA = "access_key string, item_number int, description string, quantity decimal(18,4), item_total decimal(18,2)"

# made-up invoice lines for the test: quotes, commas, a line break, accents, an emoji, empties and nulls
LINES_CSV = (
    'access_key,item_number,description,quantity,item_total\n'
    'K1,1,"Caneta, azul",2.0000,3.50\n'
    'K1,2,"Papel ""A4""",1.0000,25.00\n'
    'K2,1,"linha\nquebrada",1.5000,10.10\n'
    'K2,2,Café ☕,,7.00\n'
    'K3,1,"",3.0000,\n'
)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def _workbook(path, rows, header_row=1):
    sheet = ['<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    strings = []

    def cell(ref, value):
        if value is None:
            return ""
        if isinstance(value, str):
            strings.append(value)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'

    if header_row > 1:
        sheet.append('<row r="1">' + cell("A1", "Título") + "</row>")
    for r, values in rows:
        sheet.append(f'<row r="{r}">' + "".join(cell(f"{chr(65 + i)}{r}", v) for i, v in enumerate(values)) + "</row>")
    sheet.append("</sheetData></worksheet>")
    sst = ('<?xml version="1.0" encoding="UTF-8"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           + "".join(f'<si><t xml:space="preserve">{s.replace("&", "&amp;").replace("<", "&lt;")}</t></si>' for s in strings)
           + "</sst>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", '<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   '<sheet name="A" sheetId="1" r:id="rId7"/><sheet name="B" sheetId="2" r:id="rId8"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId8" Target="worksheets/other.xml"/><Relationship Id="rId7" Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/worksheets/data.xml", "".join(sheet))
        z.writestr("xl/worksheets/other.xml", '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                   '<row r="1"><c r="A1" t="inlineStr"><is><t>lixo</t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", sst)


def test_report_export_and_month_partitions(spark, workdir):
    report = spark.createDataFrame(
        [("1", "", "SIND A", "05/2025", 10, Decimal("35.00"), Decimal("350.00"), Decimal("280.00"), Decimal("70.00"), ""),
         ("2", "07/04/2025", "SIND; B", "05/2025", 0, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"),
          "Sem dias úteis no período")],
        "employee_id string, hire_date string, union_name string, period string, days int, daily_rate decimal(18,2), "
        "total decimal(18,2), employer_cost decimal(18,2), employee_deduction decimal(18,2), notes string",
    )
    export = os.path.join(workdir, "export")
    sinks.write_semicolon_csv(report, export, headers=tuple(f"H{i}" for i in range(10)))
    back = sinks.read_semicolon_export(spark, export, report.schema, tuple(report.columns))
    assert bag(back) == bag(report)

    by_month = os.path.join(workdir, "by_month")
    april = report.selectExpr(*[c if c != "period" else "'04/2025' AS period" for c in report.columns])
    sinks.write_report_by_period(report, by_month)
    sinks.write_report_by_period(april, by_month)
    sinks.write_report_by_period(report, by_month)
    everything = sinks.read_report_by_period(spark, by_month, report.schema)
    assert everything.count() == 4
    assert bag(sinks.read_report_by_period(spark, by_month, report.schema, ["05/2025"])) == bag(report)


def test_stage_logs_round_trip(spark, workdir):
    audit = spark.createDataFrame(
        [("days", "Matrícula 1: dias=10"), ("days", "Matrícula 2: dias=0"), ("pricing", "Matrícula 1: motivo=x")],
        "stage string, message string",
    )
    folder = os.path.join(workdir, "logs")
    sinks.write_stage_logs(audit, folder)
    assert sorted(f for f in os.listdir(folder) if not f.startswith(("_", "."))) == ["stage=days", "stage=pricing"]
    assert bag(sinks.read_stage_logs(spark, folder)) == bag(audit)


def test_an_unfinished_write_leaves_the_month_in_force(spark, workdir):
    report = spark.createDataFrame([("1", "05/2025")], "employee_id string, period string")
    sinks.write_report_by_period(report, workdir)
    newer = f"{workdir}/run=999999999999999-broken"
    report.withColumn("employee_id", F.lit("2")).withColumn("period_key", F.lit("2025-05")).write.partitionBy("period_key").parquet(newer)
    os.remove(f"{newer}/_SUCCESS")  # as if the write had been stopped before its end
    assert [r.employee_id for r in sinks.read_report_by_period(spark, workdir, report.schema).collect()] == ["1"]
    assert sinks.read_report_by_period(spark, workdir, report.schema, ["04/2025"]).count() == 0
