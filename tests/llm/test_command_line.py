from __future__ import annotations

from newsloom.llm import web_archives
from newsloom.llm.__main__ import main
from newsloom.llm.main_text import extract_main_text
from newsloom.sources.store import Store
from tests.tables import collect_rows


def test_text_extracted_from_archives_matches_table_output(spark, tiny_data, tmp_path):
    for command in ("zipped-web-archives", "page-main-text"):
        main([command, tiny_data, str(tmp_path / command)], spark)
    packages = web_archives.list_packages(
        spark, str(tmp_path / "zipped-web-archives" / "files")
    )
    records = web_archives.read_records(web_archives.locate_records(packages))
    from_table = Store(spark, str(tmp_path / "page-main-text")).load("result")
    from_archives = records.select(
        "url", extract_main_text(records.payload.cast("string"))
    )
    assert collect_rows(from_archives) == collect_rows(from_table, "url", "text")
