"""Publishing the newest result of each company, over small made-up files."""

from __future__ import annotations

import os

import pytest

from beneflux.operators.benefits import REPORT_HEADERS
from beneflux.plans.results import publish_latest_results, published_results
from beneflux.sources.workbooks import write_workbooks


def result_file(path, employees, time):
    """A made-up result file with a row for each employee."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    rows = [f'{e};;"Sind; ""A""";05/2025;10;35.50;355.00;284.00;71.00;' for e in employees]
    with open(path, "w", encoding="utf-8") as file:
        file.write("\ufeff" + "\n".join([";".join(REPORT_HEADERS), *rows]) + "\n")
    os.utime(path, (time, time))


def test_only_the_newest_file_of_each_company_is_published(spark, workdir):
    runs, out = f"{workdir}/runs", f"{workdir}/out"
    result_file(f"{runs}/a + b/RESULTADO_VR_MENSAL_04_2025.csv", ["1", "2"], 2_000_000)
    result_file(f"{runs}/a + b/RESULTADO_VR_MENSAL_05_2025.csv", ["3"], 1_000_000)
    result_file(f"{runs}/ção/RESULTADO_VR_MENSAL_05_2025.csv", ["4", "4"], 1_000_000)
    result_file(f"{runs}/none/other.csv", ["5"], 1_000_000)
    companies = {(r.folder, r.workbook, r.rows) for r in publish_latest_results(spark, runs, out).collect()}
    assert companies == {("/a + b", "/a + b/VR MENSAL 04.2025.xlsx", 2), ("/ção", "/ção/VR MENSAL 05.2025.xlsx", 2), ("/none", None, None)}
    rows = published_results(spark, out).collect()
    assert sorted((r.folder, r.workbook, r.employee_id) for r in rows) == [
        ("/a + b", "VR MENSAL 04.2025.xlsx", "1"), ("/a + b", "VR MENSAL 04.2025.xlsx", "2"),
        ("/ção", "VR MENSAL 05.2025.xlsx", "4"), ("/ção", "VR MENSAL 05.2025.xlsx", "4"),
    ]
    assert {(r.union_name, r.hire_date, r.notes, str(r.total)) for r in rows} == {('Sind; "A"', "", "", "355.00")}


def test_workbooks_need_a_mounted_folder(spark):
    with pytest.raises(ValueError):
        write_workbooks(spark.range(1).selectExpr("'x' AS name", "id"), "name", "s3a://bucket/folder", ("id",))
