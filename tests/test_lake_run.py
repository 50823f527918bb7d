"""Config-driven lake pipeline runs. All personal data in these tests is synthetic."""

import json
from dataclasses import replace
from datetime import date

import pytest
from chartlake.mapping.entities import PATIENT
from chartlake.plans.config import load_run
from chartlake.plans.lake_run import (
    LakeRun,
    RunState,
    StepFailedError,
    inventory,
    zone_status,
)
from chartlake.plans.mapped_raw import shared_id_report
from chartlake.sources.lake import GOLD, RAW, SILVER
from chartlake.sources.tables import SCHEMAS
from tests.support import frame, collect_sorted_tuples

FILES = {
    "shop/customers.csv": (
        "client_id,nom_complet,naissance,sexe\n1,Ana Odil,31/01/1990,F\n2,Ivo Velomar,02/03/1985,H\n,,,\n"
    ),
    "shop/sales.csv": "purchase_id,customer,purchase_date\nS1,1,2025-05-01\nS1,1,2025-05-01\nS2,9,2025-06-01\n",
    "lab/people.csv": "id,patient_name,dob,sex\n7,ANA ODIL,31-01-1990,femme\n8,Bo Tiska,2025-12-20,m\n",
}
EXPECTED_INVENTORY = [
    ("GOLD", "consent", 1, 1, "ok"),
    ("GOLD", "events", 2, 2, "ok"),
    ("RAW", "lab.people", 2, None, "ok"),
    ("RAW", "shop.customers", 3, None, "ok"),
    ("RAW", "shop.sales", 3, None, "ok"),
    ("SILVER", "encounter", 2, 2, "ok"),
    ("SILVER", "patient", 4, 4, "ok"),
]


@pytest.fixture
def config(spark, tmp_path, lake):
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    consent_row = (1, "shop_1", "research", True, "2025-01-01T00:00:00Z")
    frame(spark, SCHEMAS["consent_log"], [consent_row]).write.parquet(
        str(tmp_path / "consent")
    )

    def build_source_config(name, main_table, **extra_tables):
        tables = {main_table: {}, **extra_tables}
        table_configs = {
            table: {"path": str(tmp_path / name / f"{table}.csv"), **options}
            for table, options in tables.items()
        }
        return {
            "name": name,
            "type": "csv",
            "path": str(tmp_path / name),
            "main_table": main_table,
            "tables": table_configs,
        }

    sales_options = {"entity": "Encounter", "patient_column": "customer"}
    run_config = {
        "lake": str(tmp_path / "lake"),
        "catalog_prefix": lake.prefix,
        "as_of": "2025-12-31",
        "consent": {"path": str(tmp_path / "consent")},
        "sources": [
            build_source_config("shop", "customers", sales=sales_options),
            build_source_config("lab", "people"),
        ],
    }
    (tmp_path / "lake.json").write_text(json.dumps(run_config))
    return str(tmp_path / "lake.json")


class FailingPatientWriteRun(LakeRun):
    def write_entity(self, entity, tables):
        if entity == PATIENT:
            raise OSError("storage went away")
        super().write_entity(entity, tables)


def test_failed_run_resumes_from_first_incomplete_step(spark, config):
    run = load_run(spark, config)
    with pytest.raises(StepFailedError, match="silver"):
        FailingPatientWriteRun(**vars(run)).run()
    failed_state = RunState.latest(run.lake)
    assert failed_state.steps == {
        "extract": "ok",
        "map": "ok",
        "silver": "failed",
        "gold": "pending",
    }
    assert "storage went away" in failed_state.last_error
    assert zone_status(run.lake)["SILVER"]["zone_status"] == "failed"

    raw_folders = run.lake.table(RAW, "shop", "sales").folders()
    assert load_run(spark, config).run("resume").executed == ["silver", "gold"]
    assert run.lake.table(RAW, "shop", "sales").folders() == raw_folders
    assert collect_sorted_tuples(inventory(run.lake)) == EXPECTED_INVENTORY


def test_resume_does_not_skip_steps_that_never_ran(spark, config):
    run = load_run(spark, config)
    with pytest.raises(StepFailedError):
        run.run("from", "silver")
    assert set(run.run("resume", dry_run=True).steps.values()) == {"pending"}


def test_rerun_clears_unmapped_entity_from_silver_and_gold(spark, config):
    run = load_run(spark, config)
    run.run()
    replace(run, tables=[table for table in run.tables if table.is_main]).run(
        "from", "map"
    )
    assert (
        run.lake.table(SILVER, "encounter").read().count()
        == run.lake.table(GOLD, "events").read().count()
        == 0
    )


def test_id_collision_within_source_does_not_merge_different_patients(
    spark, config, tmp_path
):
    run = load_run(spark, config)
    (tmp_path / "papers.csv").write_text(
        "id,full_name,dob\n1,Zoe Kirova,1970-07-08\n2,IVO VÉLOMAR,\n"
    )
    papers_table = replace(
        run.tables[0],
        name="papers",
        path=str(tmp_path / "papers.csv"),
        is_main=False,
        entity=PATIENT,
    )
    replace(run, tables=[papers_table, run.tables[0]]).run()
    patients_df = run.lake.table(SILVER, "patient").read()
    assert collect_sorted_tuples(
        patients_df.select("source_patient_id", "name", "master_patient_id")
    ) == [
        ("shop_1", "Ana Odil", "PAT-0001"),
        ("shop_2", "IVO VÉLOMAR", "PAT-0002"),
        ("shop_2", "Ivo Velomar", "PAT-0002"),
        ("shop_papers:1", "Zoe Kirova", "PAT-0003"),
    ]
    report_df = shared_id_report(run.lake, "shop").read()
    assert collect_sorted_tuples(report_df.select("patient_key", "is_collision")) == [
        ("shop_1", True),
        ("shop_2", False),
    ]


def test_run_fails_fast_when_no_source_is_readable(spark, config, tmp_path):
    run = load_run(spark, config)
    with pytest.raises(StepFailedError, match="extract"):
        replace(
            run, tables=[replace(run.tables[0], path=str(tmp_path / "gone.csv"))]
        ).run()


@pytest.mark.parametrize(
    "arguments", [("fast",), ("from",), ("from", "bronze"), ("full", "gold")]
)
def test_run_rejects_invalid_mode_or_step(lake, arguments):
    with pytest.raises(ValueError):
        LakeRun(lake, [], date(2025, 12, 31)).run(*arguments)
