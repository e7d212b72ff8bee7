"""End-to-end CLI tests, from landing directory to report, using synthetic statements."""

import json
from datetime import date

import pytest

from cardrecon.cli import EXIT_FILES_FAILED, main
from cardrecon.queries.catalog import QUERIES
from cardrecon.storage.warehouse import Warehouse
from tests import made_up
from tests.comparing import collect_sorted_tuples


def test_list_prints_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(QUERIES)


def test_warehouse_load_reload_and_query(spark, tmp_path, capsys):
    bank_entries = [made_up.bank_entry(date(2025, 4, 9), "97.50")]
    input_dir = made_up.write_tables(tmp_path / "inputs", extrato_juridica=bank_entries)
    warehouse_dir = str(tmp_path / "warehouse")
    landing_dir = tmp_path / "drop"

    def run_cli(command: str, *args: object) -> tuple[int, dict]:
        exit_code = main([command, warehouse_dir, *map(str, args)], spark)
        return exit_code, json.loads(capsys.readouterr().out or "{}")

    landing_dir.mkdir()
    (landing_dir / "EXTRATO_1").write_bytes(
        made_up.make_extrato_file(made_up.make_detail_line(tipo_lancamento="1"))
    )
    (landing_dir / "EXTRATO_2").write_bytes(b"")
    with pytest.raises(SystemExit, match="no warehouse"):
        run_cli("run", landing_dir)
    assert run_cli("init", "--inputs", input_dir, "--buckets", 2) == (0, {})
    exit_code, summary = run_cli("run", landing_dir)
    assert exit_code == EXIT_FILES_FAILED
    assert (
        summary.items()
        >= {"processed": 1, "failed": 1, "total": 2, "matched": 1}.items()
    )
    outcomes_df = spark.read.csv(summary["report"], header=True)
    assert collect_sorted_tuples(outcomes_df, "outcome") == [("loaded",), ("rejected",)]

    (landing_dir / "EXTRATO_1").write_bytes(
        made_up.make_extrato_file(
            made_up.make_detail_line(valor_liquido_venda="190.00")
        )
    )
    assert run_cli("reload", landing_dir, "EXTRATO_1", "EXTRATO_9") == (
        EXIT_FILES_FAILED,
        {"processed": 1},
    )
    output_dir = tmp_path / "report"
    run_cli(
        "query",
        "mdr_by_product_month",
        "--set",
        "month=2025-03-01",
        "--output",
        output_dir,
    )
    report_df = spark.read.parquet(str(output_dir))
    assert collect_sorted_tuples(report_df, "codigo_produto", "mdr_nominal") == [
        ("Visa Crédito", 10)
    ]

    assert run_cli("compact", "transacoes", "conciliacao_master") == (0, {})
    for option, value in {"--month": "2025-03", "--files": "EXTRATO_1"}.items():
        run_cli("facts", option, value, "--output", tmp_path / value)
        assert collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / value)), "line_no"
        ) == [(1,)]
    assert run_cli("export", tmp_path / "plain") == (0, {"exported": 1})
    assert (tmp_path / "plain/EXTRATO_1").read_bytes() == (
        landing_dir / "EXTRATO_1"
    ).read_bytes()
    assert run_cli("delete", "EXTRATO_1", "EXTRATO_9") == (0, {"deleted": 1})
    assert run_cli("refresh", "--from-scratch")[1]["portal"] == 0

    (landing_dir / "EXTRATO_1").unlink()
    assert (
        run_cli("rebuild", landing_dir)[1].items()
        >= {"controle_arquivos": 2, "transacoes": 1}.items()
    )


def test_warehouse_watch_resume_and_list_unused_folders(spark, tmp_path, capsys):
    orphaned_row = made_up.report(file_name="EXTRATO_stopped", file_id="unrecorded")
    input_dir = made_up.write_tables(tmp_path / "inputs", transacoes=[orphaned_row])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir = tmp_path / "drop"

    def run_cli(command: str, *args: object) -> dict:
        assert main([command, warehouse.root, *map(str, args)], spark) == 0
        return json.loads(capsys.readouterr().out or "{}")

    landing_dir.mkdir()
    run_cli("init", "--inputs", input_dir, "--adopt", "transacoes")
    (landing_dir / "EXTRATO_1").write_bytes(
        made_up.make_extrato_file(made_up.make_detail_line())
    )
    run_cli("watch", landing_dir)
    (landing_dir / "EXTRATO_2").write_bytes(
        made_up.make_extrato_file(made_up.make_detail_line())
    )
    assert run_cli("resume", landing_dir) == {"processed": 1, "failed": 0, "total": 1}
    assert collect_sorted_tuples(warehouse.read("transacoes"), "file_name") == [
        ("EXTRATO_1",),
        ("EXTRATO_2",),
    ]

    assert run_cli("refresh")["elapsed_seconds"] > 0
    unused_folders = run_cli("unused")["unused"]
    active_folders = [
        path for table in warehouse.snapshot().tables.values() for path in table.folders
    ]
    assert any("/conciliacao_master/" in folder for folder in unused_folders)
    assert all(folder.startswith(warehouse.root) for folder in unused_folders)
    assert not any(path.startswith(tuple(unused_folders)) for path in active_folders)


def test_watch_processes_hidden_and_empty_files_once_and_vacuums_old_versions(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir = tmp_path / "drop"
    (landing_dir / "_late").mkdir(parents=True)
    for name in ("EXTRATO_plain", ".EXTRATO_dot", "_late/EXTRATO_below"):
        (landing_dir / name).write_bytes(
            made_up.make_extrato_file(made_up.make_detail_line())
        )
    (landing_dir / "EXTRATO_empty").write_bytes(b"")
    main(
        ["init", warehouse.root, "--inputs", made_up.write_tables(tmp_path / "inputs")],
        spark,
    )
    for _ in range(2):
        assert (
            main(
                ["watch", warehouse.root, str(landing_dir), "--keep-versions", "1"],
                spark,
            )
            == 0
        )
        assert collect_sorted_tuples(
            warehouse.read("streamed_files"), "file_name", "status"
        ) == [
            (".EXTRATO_dot", "SUCESSO"),
            ("EXTRATO_below", "SUCESSO"),
            ("EXTRATO_empty", "ERRO"),
            ("EXTRATO_plain", "SUCESSO"),
        ]
    assert warehouse.unused_folders() == []
    row_counts = {
        name: warehouse.read(name).count() for name in warehouse.snapshot().tables
    }
    assert row_counts.items() >= {"transacoes": 3, "conciliacao_master": 1}.items()
