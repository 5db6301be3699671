"""Tests for the ML jobs: accuracy on held-out data and no leakage of future data."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    month,
    regexp_replace,
    to_date,
    when,
)

from shelfsync.models.add_volume import add_volume_forecast
from shelfsync.models.feed_anomalies import pre_shipment_review, unusual_feed_detection
from shelfsync.models.matching import (
    closest_donors,
    extract_bib_features,
    missing_number_match,
)
from shelfsync.models.recovery import FEATURES, loss_examples, recovery_likelihood
from shelfsync.operators import skew
from shelfsync.policy import DEFAULT_POLICY
from shelfsync.session import TASK_ROWS_SETTING
from shelfsync.sources.catalog import open_catalog
from shelfsync.specs import build_spec_sql
from shelfsync.storage.scratch import materialize
from tests.support import (
    query_duckdb,
    entry,
    get_executed_plan,
    make_item,
    records,
    session_settings,
    collect_sorted_tuples,
    write_catalog,
)

FIRST_DAY = date(2024, 9, 2)


class TestAddVolume:
    @pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
    def test_outperforms_seasonal_naive_baseline(self, spark, sample_data, scale):
        source = str(sample_data / scale)
        first_copies = [
            row
            for row in query_duckdb(source, build_spec_sql("first_copy_dates"))
            if row["first_copy_at"]
        ]
        actual_counts = Counter(
            (row["tenant_id"], row["first_copy_at"].date()) for row in first_copies
        )
        tenants = sorted({tenant for tenant, day in actual_counts if day < FIRST_DAY})
        tenant_days = [
            (tenant, FIRST_DAY + timedelta(offset))
            for tenant in tenants
            for offset in range(91)
        ]

        forecast = collect_sorted_tuples(add_volume_forecast(spark, source))

        assert [row[:3] for row in forecast] == [
            (*key, actual_counts[key]) for key in tenant_days
        ]
        y_true, y_pred = np.array([row[2:] for row in forecast]).T
        last_monday = FIRST_DAY - timedelta(7)
        baseline = [
            actual_counts[tenant, last_monday + timedelta(day.weekday())]
            for tenant, day in tenant_days
        ]
        assert y_pred.min() >= 0
        assert y_pred.sum() == pytest.approx(y_true.sum(), rel=0.3)
        assert np.sum((y_pred - y_true) ** 2) <= 0.8 * np.sum((baseline - y_true) ** 2)

    def test_forecast_does_not_use_future_data(self, spark, sample):
        catalog = open_catalog(spark, sample)
        past_items_df = catalog["item_records"].filter(
            to_date("first_available_at") < FIRST_DAY
        )
        full_forecast, past_only_forecast = (
            collect_sorted_tuples(
                add_volume_forecast(spark, tables).drop("actual_titles")
            )
            for tables in (
                catalog,
                catalog.with_tables(item_records=past_items_df.repartition(3)),
            )
        )
        assert full_forecast == past_only_forecast

    def test_forecast_is_robust_to_bulk_load_outlier(self, spark, tmp_path):
        days_back = [*range(1, 365), *5000 * [3]]
        arrival_times = [datetime(2024, 9, 2) - timedelta(days) for days in days_back]
        items = [
            make_item(bib, first_available_at=ts)
            for bib, ts in enumerate(arrival_times)
        ]
        forecast_df = add_volume_forecast(
            spark, write_catalog(tmp_path, item_records=items), days=7
        )
        assert sum(
            rate for (rate,) in collect_sorted_tuples(forecast_df, "forecast_titles")
        ) == pytest.approx(7, 0.1)


class TestRecovery:
    @pytest.mark.parametrize(
        ("scale", "least_area"), [("sf0.01", 0.58), ("sf0.1", 0.66)]
    )
    def test_meets_minimum_auc_on_held_out_period(
        self, spark, sample_data, scale, least_area
    ):
        source = str(sample_data / scale)
        expected = query_duckdb(
            source,
            f"""SELECT history_id, item_id, recovered AND ended_at <= lost_at + INTERVAL 30 DAY
            FROM ({build_spec_sql("loss_episodes")})
            WHERE lost_at >= '2024-10-01' AND lost_at < '2025-02-01' ORDER BY ALL""",
        )
        scored = collect_sorted_tuples(recovery_likelihood(spark, source))
        assert [row[:3] for row in scored] == [tuple(row.values()) for row in expected]
        assert all(0 <= row[3] <= 1 for row in scored)
        pos_scores, neg_scores = (
            np.array([row[3] for row in scored if row[2] == label])
            for label in (True, False)
        )
        assert (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2 >= least_area

    def test_rerun_saves_new_model_with_same_predictions(self, spark, sample, tmp_path):
        first_df, second_df = (
            recovery_likelihood(spark, sample, model_dir=tmp_path) for _ in range(2)
        )
        assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df)
        assert len(list(tmp_path.iterdir())) == 2

    def test_features_do_not_leak_future_events_or_current_statuses(
        self, spark, awkward
    ):
        catalog = open_catalog(spark, awkward)
        cutoff = date(2025, 2, 20)
        null_status = lit(None).cast("bigint")
        as_of_catalog = catalog.with_tables(
            item_history=catalog["item_history"].filter(to_date("changed_at") < cutoff),
            item_records=catalog["item_records"].withColumns(
                {"item_status": null_status, "record_status": null_status}
            ),
        )
        current_df, as_of_df = (
            loss_examples(tables, DEFAULT_POLICY).filter(to_date("lost_at") < cutoff)
            for tables in (catalog, as_of_catalog)
        )
        assert (
            collect_sorted_tuples(current_df, "history_id", *FEATURES)
            == collect_sorted_tuples(as_of_df, "history_id", *FEATURES)
            != []
        )


class TestMatching:
    @pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
    def test_meets_minimum_precision_and_recall_on_held_out_bibs(
        self, spark, sample_data, scale
    ):
        source = str(sample_data / scale)
        bibs = {
            row["bib_id"] for row in query_duckdb(source, "SELECT bib_id FROM bibs")
        }
        numbers_by_bib = defaultdict(set)
        for row in query_duckdb(
            source, f"FROM ({build_spec_sql('bib_numbers')}) WHERE number > 0"
        ):
            numbers_by_bib[row["bib_id"]].add(row["number"])
        donors = {bib for bib in bibs & numbers_by_bib.keys() if bib % 5}
        held_out = bibs & numbers_by_bib.keys() - donors
        donor_numbers = set().union(*(numbers_by_bib[donor] for donor in donors))

        rows = collect_sorted_tuples(missing_number_match(spark, source))

        query_bibs = sorted(bibs - donors)
        assert [row[:2] for row in rows] == [
            (bib, bib in held_out) for bib in query_bibs
        ]
        for _, _, match, score in rows:
            assert (match, score) == (None, None) or (
                match in donors and 0 <= score <= 1
            )
        predicted_pairs = [
            (bib, match) for bib, is_held_out, match, _ in rows if is_held_out and match
        ]
        true_positives = sum(
            bool(numbers_by_bib[bib] & numbers_by_bib[match])
            for bib, match in predicted_pairs
        )
        assert true_positives >= 0.4 * sum(
            bool(numbers_by_bib[bib] & donor_numbers) for bib in held_out
        )
        assert true_positives >= 0.7 * len(predicted_pairs)

    def test_held_out_numbers_do_not_leak_into_matches(self, spark, sample):
        catalog = open_catalog(spark, sample)
        control_number = col("control_number")
        is_held_out = col("bib_id") % 5 == 0
        masked_number = regexp_replace(
            control_number, "(?<![0-9])[1-9][0-9]{0,9}(?![0-9])", "1"
        )
        masked_df = catalog["control_numbers"].withColumn(
            "control_number", when(is_held_out, masked_number).otherwise(control_number)
        )
        matches_df = missing_number_match(
            spark, catalog.with_tables(control_numbers=masked_df)
        )
        assert collect_sorted_tuples(matches_df) == collect_sorted_tuples(
            missing_number_match(spark, catalog)
        )

    def test_matches_record_variants_but_not_other_editions(self, spark, tmp_path):
        def make_variants(title):
            """Return synthetic variants of one book's record; the last is a different edition."""
            author = "Müller, Anna"
            return [
                (
                    unicodedata.normalize("NFD", title.upper()) + " /",
                    "Anna Müller",
                    2001,
                    "book",
                ),
                (f" {title.replace(' ', '')} : a novel", "Müller, A.", 2001, "book"),
                (title.replace("garden", "gardn"), author, 2001, "book"),
                (title, None, 2001, "book"),
                (title, author, None, "book"),
                (title, author, 2015, "book"),
            ]

        bibs = [(0, None, None, None, None)]
        numbers = []
        expected = [(0, None)]
        for work_id in range(1, 61):
            title, original_id, variant_id = (
                f"The café garden {work_id} {work_id}",
                2 * work_id,
                2 * work_id + 1,
            )
            is_other_edition = work_id % 6 == 5
            bibs += [(original_id, title, "Müller, Anna", 2001, "book")]
            bibs += [(variant_id, *make_variants(title)[work_id % 6])]
            numbers.append((original_id, f"(OCoLC){work_id}"))
            if work_id > 6:
                numbers.append(
                    (variant_id, f"(OCoLC){work_id + 1000 * is_other_edition}")
                )
            else:
                expected.append((variant_id, None if is_other_edition else original_id))
        source = write_catalog(tmp_path, bibs=bibs, control_numbers=numbers)
        matches_df = missing_number_match(spark, source, hold_out_every=None)
        assert collect_sorted_tuples(matches_df, "bib_id", "match_bib_id") == expected

    def test_distinguishes_authors_with_same_initials(self, spark, tmp_path):
        # The author names are fictitious.
        authors = [
            "Mark Adams",
            "Adams, Mark",
            "Anna Müller",
            "Müller, Anna",
            "MULLER, ANNA",
        ]
        bibs = [
            (bib_id, "Collected poems", author, 2001, "book")
            for bib_id, author in enumerate(authors)
        ]
        numbers = [(bib_id, f"(OCoLC){1 + bib_id // 2}") for bib_id in range(4)]
        source = write_catalog(tmp_path, bibs=bibs, control_numbers=numbers)
        matches_df = missing_number_match(spark, source, hold_out_every=None)
        assert collect_sorted_tuples(matches_df, "bib_id", "match_bib_id") == [(4, 2)]


@pytest.fixture(scope="module")
def alike_bibs(spark, tmp_path_factory):
    """Return features of synthetic bibs with a vocabulary so small that most have near-duplicates."""
    rng = random.Random(0)
    words = [
        "garden",
        "winter",
        "river",
        "stone",
        "night",
        "glass",
        "harbour",
        "letters",
    ]
    field_choices = [
        ["Adams, Mark", "Anna Müller", "Brown, Tom", None],
        [2001, 2002, 2003, None],
        ["book", "video", None],
    ]
    titles = [" ".join(rng.sample(words, rng.randint(1, 4))) for _ in range(200)]
    rows = [
        (bib_id, title, *map(rng.choice, field_choices))
        for bib_id, title in enumerate(titles)
    ]
    source = write_catalog(tmp_path_factory.mktemp("alike"), bibs=rows)
    bibs_df = open_catalog(spark, source)["bibs"].withColumn(
        "is_donor", col("bib_id") % 3 > 0
    )
    return materialize(extract_bib_features(bibs_df), "described-bibs")


class TestMatchingAtScale:
    def test_shuffles_once_by_form_into_bounded_partitions_and_never_by_key(
        self, spark, alike_bibs
    ):
        with session_settings(spark, {TASK_ROWS_SETTING: "50"}):
            plan = get_executed_plan(closest_donors(alike_bibs))
        shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#.*?, (\d+)\)", plan)
        assert [column for column, _ in shuffles] == ["bib_id", "form"]
        assert 50 * int(shuffles[1][1]) >= alike_bibs.select(explode("forms")).count()

    @pytest.mark.parametrize("listed_keys", [skew.MAX_LISTED_KEYS, 0])
    def test_repartitions_skewed_titles_without_changing_matches(
        self, spark, alike_bibs, monkeypatch, listed_keys
    ):
        expected = collect_sorted_tuples(closest_donors(alike_bibs))
        monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed_keys)
        with session_settings(spark, {skew.HOT_KEY_SETTING: "10"}):
            matches_df = closest_donors(alike_bibs)
        assert "Exchange hashpartitioning(key" in get_executed_plan(matches_df)
        assert collect_sorted_tuples(matches_df) == expected != []


class TestUnusualFeeds:
    def test_flags_each_anomaly_type_without_false_positives(self, spark, tmp_path):
        rng = random.Random(0)

        def make_lines(numbers):
            return [f",(OCoLC){number}" for number in numbers]

        # The anomalies are synthetic.
        anomalies = {
            7: ("too_large", make_lines(range(3000))),
            10: ("too_small", make_lines(range(8))),
            13: ("damaged_lines", make_lines(range(150)) + 50 * [",(OCo"]),
            16: ("repeated_lines", 2 * make_lines(range(100))),
            19: ("unfamiliar_lines", make_lines(range(9000, 9200))),
        }
        lines_by_day = {
            day: make_lines(rng.sample(range(5000), rng.randint(170, 230)))
            for day in range(22)
        }
        lines_by_day |= {0: make_lines(range(5000))} | {
            day: lines for day, (_, lines) in anomalies.items()
        }
        archive = [
            (101, FIRST_DAY + timedelta(day), "DELETE", "c", line)
            for day, lines in lines_by_day.items()
            for line in lines
        ]
        scored_df = unusual_feed_detection(
            spark, write_catalog(tmp_path, feed_archive=archive)
        )
        verdicts = [
            row[1:]
            for row in collect_sorted_tuples(
                scored_df, "run_date", "verdict", "reasons"
            )
        ]
        assert verdicts[:4] == 4 * [("learning", None)]
        assert verdicts[4:] == [
            ("unusual", anomalies[day][0]) if day in anomalies else ("normal", "")
            for day in range(4, 22)
        ]

    def test_anomaly_rate_is_low_and_verdicts_do_not_use_future_files(
        self, spark, sample_data
    ):
        catalog = open_catalog(spark, sample_data / "sf0.1")
        scored_df = unusual_feed_detection(spark, catalog)
        is_early = month("run_date") == 2
        verdict_counts = Counter(row["verdict"] for row in records(scored_df))
        assert verdict_counts["unusual"] < 0.05 * verdict_counts["normal"]
        early_catalog = catalog.with_tables(
            feed_archive=catalog["feed_archive"].filter(is_early)
        )
        assert collect_sorted_tuples(
            unusual_feed_detection(spark, early_catalog)
        ) == collect_sorted_tuples(scored_df.filter(is_early))

    def test_scores_current_run_files_before_writing(self, spark, tmp_path):
        def make_withdrawn_items(branch_id, num_titles):
            return [
                make_item(bib, branch_id=branch_id, item_status=11)
                for bib in range(num_titles)
            ]

        archive = [
            (tenant, date(2025, 3, day), "DELETE", f"8{tenant}", f",(OCoLC){number}")
            for tenant in (101, 102)
            for day in range(5, 13)
            for number in range(20)
        ]
        source = write_catalog(
            tmp_path,
            control_numbers=[(bib, f"(OCoLC){bib}") for bib in range(500)],
            item_records=make_withdrawn_items(1000, 22)
            + make_withdrawn_items(1001, 500),
            library_settings=[entry(1, "101"), entry(2, "102")],
            feed_archive=archive,
        )
        assert collect_sorted_tuples(
            pre_shipment_review(spark, source), "tenant_id", "line_count", "reasons"
        ) == [
            (101, 22, ""),
            (102, 500, "too_large,unfamiliar_lines"),
        ]
