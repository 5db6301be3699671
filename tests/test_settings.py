"""Tests for reading settings. All credentials and malformed files are synthetic."""

import json
import random
from datetime import date

import pytest

from shelfsync.plans.sync import settings_load, sync_job_list
from shelfsync.sources.settings import (
    LEGACY_KEYS,
    PUBLIC_FIELDS,
    SettingsError,
    read_settings,
)
from tests.support import (
    assert_same_rows,
    query_duckdb,
    entry,
    records,
    collect_sorted_tuples,
    write_catalog,
)

SETTINGS_FILE_CONTENTS = [
    None,
    "",
    " \r\n\t",
    "\ufeff",
    "\ufeff[ ]\r\n",
    " \ufeff[]",
    "\u00a0",
    "{}",
    "[{}, {}]",
    '{"tenant_key": 7, "TENANT_NAME": " caf\\u00e9 \\"x\\" ", "remote_dir": null}',
    '[{"Tenant_Key": 123456789012345678901234567890123456789012, "extra": {"a": [1.5]}}]',
    '[{"tenant_\u212aey": "a Kelvin sign is no K"}]',
    '[{"sftp_username": " ", "sftp_password": 0}, {"sftp_username": "u", "sftp_password": ""}]',
    '[{"tenant_key": "1"}] trailing',
    '[{"tenant_key": "1"}]]',
    '[{"tenant_key": "1"}],[{"digest": "x"}]]',
    '{"tenant_key": "1"},{"tenant_key": "2"}',
    '{"tenant_key": "1"}],[{"tenant_key": "2"}',
    '[{"tenant_key": "1"},]',
    '[{"tenant_key": "1"}, null]',
    '[{"tenant_key": "1"}, 2]',
    '[[{"tenant_key": "1"}]]',
    "[{'tenant_key': '1'}]",
    '[{"tenant_key": NaN}]',
    '[{"tenant_key": 01}]',
    '[{"tenant_key": "a\nb"}]',
    '"[{}]"',
    "null",
    "12",
]


def expected_rows(path: str, text: str | None) -> list[dict]:
    """Return the expected rows for a settings file, using Python's JSON parser as the reference."""

    def reject_constant(constant):
        raise ValueError(constant)

    null_fields = dict.fromkeys([*PUBLIC_FIELDS, "has_credentials"])
    text = (text or "").removeprefix("\ufeff").strip(" \t\r\n")
    try:
        parsed = json.loads(text or "[]", parse_int=str, parse_constant=reject_constant)
    except ValueError:
        parsed = None
    objects = parsed if isinstance(parsed, list) else [parsed]
    if not objects or not all(isinstance(obj, dict) for obj in objects):
        verdict = "malformed" if objects else "empty"
        return [{"file_path": path, "entry_no": 0, "verdict": verdict} | null_fields]
    normalized = [
        {key.lower(): obj[key] for key in obj if key.isascii()} for obj in objects
    ]
    return [
        {"file_path": path, "entry_no": entry_no, "verdict": "ok"}
        | {name: obj.get(name) for name in PUBLIC_FIELDS}
        | {
            "has_credentials": bool(
                obj.get("sftp_username") and obj.get("sftp_password")
            )
        }
        for entry_no, obj in enumerate(normalized, start=1)
    ]


def assert_matches_python_parser(spark, source):
    files = query_duckdb(source, "FROM settings_files")
    expected = [row for file in files for row in expected_rows(*file.values())]
    assert_same_rows(records(settings_load(spark, source)), expected)


def test_sample_files_match_python_parser(spark, sample):
    assert_matches_python_parser(spark, sample)


def test_edge_case_files_match_python_parser(spark, tmp_path):
    files = [(f"{i}.json", text) for i, text in enumerate(SETTINGS_FILE_CONTENTS)]
    assert_matches_python_parser(spark, write_catalog(tmp_path, settings_files=files))


def test_fuzzed_files_match_python_parser(spark, tmp_path):
    valid_json = '[{"tenant_key":"a","note":{"b":["c"]}},{"remote_dir":"/d"}]'
    rng, files = random.Random(0), []
    for i in range(1500):
        pos = rng.randrange(len(valid_json) + 1)
        mutation = rng.choice(["", *'[]{},:"\\ x'])
        files.append(
            (
                f"{i}.json",
                valid_json[:pos] + mutation + valid_json[pos + rng.randrange(2) :],
            )
        )
    assert_matches_python_parser(spark, write_catalog(tmp_path, settings_files=files))


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16"])
def test_accepts_current_and_legacy_key_names(spark, tmp_path, encoding):
    current_entry = entry(1, "101", tenant_name="Zürich")
    legacy_entry = {
        LEGACY_KEYS[name].upper(): current_entry[name] for name in LEGACY_KEYS
    }
    path = tmp_path / "settings.json"
    path.write_text(
        json.dumps([current_entry, legacy_entry], ensure_ascii=False), encoding=encoding
    )
    expected_fields = {name: current_entry[name] for name in PUBLIC_FIELDS} | {
        "has_credentials": True
    }
    assert records(read_settings(spark, path)) == [
        {"entry_no": entry_no} | expected_fields for entry_no in (1, 2)
    ]


def test_empty_file_has_no_entries(spark, empty, tmp_path):
    path = tmp_path / "settings.json"
    path.touch()
    assert read_settings(spark, path).count() == 0
    assert collect_sorted_tuples(
        settings_load(spark, empty, path=path), "entry_no", "verdict"
    ) == [(0, "empty")]


def test_query_plan_does_not_leak_credentials(spark, tmp_path, capsys):
    (tmp_path / "settings.json").write_text(json.dumps(entry(1, "101")))
    read_settings(spark, tmp_path / "settings.json").explain(extended=True)
    assert "made-up" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "content", [b'[{"sftp_password": "made-up"', b'["made-up\xff"]']
)
def test_malformed_file_raises_without_leaking_contents(spark, tmp_path, content):
    (tmp_path / "settings.json").write_bytes(content)
    with pytest.raises(SettingsError) as exc_info:
        read_settings(spark, tmp_path / "settings.json")
    assert "made-up" not in str(exc_info.value)


def test_job_state_follows_precedence_order(spark, tmp_path):
    settings = [
        entry(1, "101"),
        entry(2, "102", delete_collection_id=None),
        entry(3, "abc", tenant_name="", add_collection_id=""),
        entry(4, "abc", add_collection_id=""),
        entry(5, "101", delete_collection_id="?") | {"tenant_key": " 0101 "},
    ]
    source = write_catalog(tmp_path, library_settings=settings)
    jobs_df = sync_job_list(spark, source, run_date=date(2024, 1, 12))
    assert collect_sorted_tuples(
        jobs_df, "entry_no", "operation", "tenant_id", "file_stem", "state"
    ) == [
        (1, "ADD", 101, "9101.lib101.20240112", "overwritten"),
        (1, "DELETE", 101, "8101.lib101.20240112", "planned"),
        (2, "ADD", 102, "9102.lib102.20240112", "planned"),
        (2, "DELETE", 102, None, "skipped_collection"),
        (3, "ADD", None, None, "skipped_settings"),
        (3, "DELETE", None, None, "skipped_settings"),
        (4, "ADD", None, None, "skipped_collection"),
        (4, "DELETE", None, "8abc.libabc.20240112", "failed"),
        (5, "ADD", 101, "9101.lib101.20240112", "planned"),
        (5, "DELETE", 101, "?.lib101.20240112", "failed"),
    ]
