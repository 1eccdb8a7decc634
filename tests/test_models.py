"""Test the ML models for prediction quality and target leakage. All names and values are synthetic."""

import random
from itertools import combinations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lakeweir.models import file_anomalies, identities, sensitivity, vehicle_value
from lakeweir.plans import gate
from lakeweir.queries.tables import read_table
from lakeweir.sources.local import create_local_df
from tests.awkward import LOAN_FIELDS
from tests.support import assert_rows_equal, collect_dicts, make_table_df


def test_fuzzy_name_match_requires_shared_phone_or_customer_id(spark):
    # Each row is (name, phone, customer ID, expected identity ID).
    people = [
        ("Zoë O'Brannagh", "1", 7, 0),
        ("ZOE OBRANNAGH", "2", 7, 0),
        ("Obranagh, Zoe", "2", None, 0),
        ("Piet O'Brannagh", "1", 7, 3),
        ("Zoë O'Brannagh", "9", 8, 4),
        ("Al Li", "3", None, 5),
        ("Al Lu", "3", None, 6),
        ("Ann Lee", "4", None, 7),
        ("Ann Lea", "4", None, 7),
        ("Dan Brown", "5", None, 9),
        ("Ann Brown", "5", None, 10),
        ("Mario Santos", "6", 1, 11),
        ("Maria Santos", "6", 2, 12),
        ("Maria Santos", "6", None, 12),
    ]
    columns = ["version_id", "customer_name", "phone_no", "uai_id"]
    rows = [
        dict(zip(columns, [version_id, *person]))
        for version_id, person in enumerate([*people, (" ", "1"), (None, "1")])
    ]
    matched_df = identities.match_identities(
        make_table_df(spark, "consent_history", rows)
    )
    assert_rows_equal(
        matched_df.select("version_id", "identity_id"),
        [(version_id, person[3]) for version_id, person in enumerate(people)],
    )


def test_synthetic_customers_are_matched_with_high_precision_and_recall(spark):
    rng = random.Random(5)
    rows = []
    true_customer_ids = []
    first_names = [
        "Mario",
        "Maria",
        "Daniel",
        "Daniela",
        "Ingrid",
        "Oluwaseun",
        "Thomas",
        "Yasmin",
    ]
    for household in range(120):
        surname = rng.choice(["Santos", "Okonkwo", "Lindqvist", "Marchetti", "Novak"])
        for first_name in rng.sample(first_names, rng.randrange(1, 4)):
            customer_id = len(rows)
            for _ in range(5):
                name = f"{first_name} {surname}"
                typo_offset = rng.randrange(1, 4)
                name_variant = rng.choice(
                    [
                        name,
                        name,
                        name.upper(),
                        f"{surname}, {first_name}",
                        name[:-typo_offset] + name[-typo_offset:][1:],
                    ]
                )
                phone = rng.choice([f"home {household}"] * 4 + ["0005550100"])
                attributes = {
                    "customer_name": name_variant,
                    "phone_no": phone,
                    "uai_id": rng.choice([customer_id] * 4 + [None]),
                }
                rows.append({"version_id": len(rows), **attributes})
                true_customer_ids.append(customer_id)

    matched_rows = collect_dicts(
        identities.match_identities(
            make_table_df(spark, "consent_history", rows)
        ).orderBy("version_id")
    )
    predicted_pairs, true_pairs = (
        {
            pair
            for pair in combinations(range(len(rows)), 2)
            if cluster_ids[pair[0]] == cluster_ids[pair[1]]
        }
        for cluster_ids in (
            [row["identity_id"] for row in matched_rows],
            true_customer_ids,
        )
    )
    assert len(predicted_pairs & true_pairs) >= 0.98 * len(predicted_pairs) and len(
        predicted_pairs & true_pairs
    ) >= 0.85 * len(true_pairs)


def test_flags_files_with_outlier_record_count_or_value_scale(spark, awkward, root):
    rng, files, lines = random.Random(2), [], []
    for file_id in range(24):
        n_records, scale = {0: (2000, 1), 1: (40, 1000)}.get(
            file_id, (rng.randrange(35, 45), 1)
        )
        csv_rows = [
            f"{rng.randrange(10**6)},2025-01-31,ACTIVE,{rng.randrange(100, 999) * scale},0,false"
            for _ in range(n_records)
        ]
        lines += [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate([",".join(LOAN_FIELDS), *csv_rows])
        ]
        file_metadata = {
            "file_id": file_id,
            "feed": "loan_tape",
            "schema_version": 2,
            "file_path": f"{file_id}.csv",
        }
        files.append(file_metadata | {"size_bytes": sum(map(len, csv_rows))})
    landing_dfs = make_table_df(spark, "landed_files", files), make_table_df(
        spark, "landed_lines", lines
    )
    ranked_df = file_anomalies.rank_files(
        gate.evaluate_files(
            *landing_dfs, read_table(spark, awkward.path, "feed_schemas")
        ),
        root,
    )
    assert_rows_equal(
        ranked_df.filter("is_anomaly").select("file_id", "oddest_measure"),
        [(0, "log_records"), (1, "value_surprise")],
    )


def test_tag_suggestions_do_not_leak_labels_from_same_table(spark, root):
    key_schema = "schema_name string, table_name string, column_name string"
    columns = [
        ("raw", f"T{n}", name) for n in range(30) for name in ("TAX_ID", "AMOUNT")
    ] + [("raw", "T0", "SECRET")]
    attributes = F.lit(None).cast(
        "array<struct<type_name: string, attribute_value: string>>"
    )
    catalog_columns_df = create_local_df(spark, columns, key_schema).withColumn(
        "asset_attributes", attributes
    )
    scripts_df = catalog_columns_df.selectExpr(
        "schema_name", "table_name", "'x' AS file_text"
    )

    def get_suggestions(target_table_label):
        tags = [
            (*column, target_table_label if column[1] == "T0" else "SENSITIVE")
            for column in columns
            if column[2] != "AMOUNT"
        ]
        suggestions_df = sensitivity.suggest_tags(
            catalog_columns_df,
            create_local_df(spark, tags, f"{key_schema}, sensitivity string"),
            scripts_df,
            root,
        )
        return suggestions_df.filter("table_name = 'T0'").drop("known_label")

    baseline_df = get_suggestions("NON_SENSITIVE")
    assert_rows_equal(get_suggestions("SENSITIVE"), collect_dicts(baseline_df))
    predictions_df = sensitivity.predict(
        sensitivity.extract_column_features(catalog_columns_df),
        spark.read.parquet(f"{root}/model"),
    )
    for suggestions_df in (baseline_df, predictions_df):
        assert (
            suggestions_df.filter("column_name = 'TAX_ID'").first().suggested_label
            == "SENSITIVE"
        )


def test_value_estimate_does_not_leak_target_from_same_loan(spark, root):
    columns = ["LOAN_NUM", "VEHICLE_MAKE", "VEHICLE_VALUE_AT_ORIGINATION"]
    loans = [[str(n), "AB"[n % 2], str(10_000 * (1 + n % 2))] for n in range(40)] + [
        ["odd", "C", "9000000"]
    ] * 5
    rows = [
        (1, line_no, None, columns, values)
        for line_no, values in enumerate([*loans, ["blank", "B", None]])
    ]
    schema = "file_id bigint, line_no int, problem string, columns array<string>, values array<string>"
    records_df = create_local_df(spark, rows, schema)

    estimates = {
        row["loan_num"]: row["estimated_value"]
        for row in collect_dicts(vehicle_value.estimate_values(records_df, root))
    }
    assert estimates["odd"] < 20_000 and 19_000 < estimates["blank"] < 21_000
    predictions_df = vehicle_value.predict(
        vehicle_value.extract_vehicle_features(records_df),
        PipelineModel.load(f"{root}/model"),
    )
    assert predictions_df.filter("loan_num = 'odd'").first().estimated_value > 1_000_000


def test_out_of_fold_estimates_work_with_only_two_loans(spark, root):
    columns = ["LOAN_NUM", "VEHICLE_VALUE_AT_ORIGINATION"]
    rows = [(1, 1, None, columns, ["a", "100"]), (1, 2, None, columns, ["b", "300"])]
    schema = "file_id bigint, line_no int, problem string, columns array<string>, values array<string>"
    estimates_df = vehicle_value.estimate_values(
        create_local_df(spark, rows, schema), root
    )
    assert_rows_equal(
        estimates_df.select("loan_num", "estimated_value"), [("a", 300.0), ("b", 100.0)]
    )
