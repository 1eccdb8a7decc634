"""The expected unique key and schema of each query result, which downstream consumers rely on."""

RESULT_SCHEMAS = {
    "approx_arrival_lag": (
        "source",
        "source string, n_records bigint, max_lag bigint, lag_p50 bigint, lag_p90 bigint, lag_p99 bigint",
    ),
    "approx_distinct_phones": (
        "grain, batch_id, source",
        "grain string, batch_id string, source string, n_records bigint, approx_phones bigint",
    ),
    "approx_hot_phones": (
        "phone_no",
        "phone_no string, approx_records bigint, n_total bigint",
    ),
    "approx_loan_distributions": (
        "report_date, column_name",
        "report_date date, column_name string, n_values bigint, min_value decimal(18,2), max_value decimal(18,2), "
        "p05 decimal(18,2), p50 decimal(18,2), p95 decimal(18,2)",
    ),
    "batch_folder_reload": (
        "record_id",
        "record_id bigint, batch_id string, id string, phonenumber string, sourcechannel string, "
        "nationaldncregindicator boolean, busfunctionconsent_promotional_indicator boolean, "
        "busfunctionconsent_promotional_timestamp string, "
        "busfunctionconsent_promotional_tcpaconsent_dialer_indicator boolean, "
        "busfunctionconsent_promotional_tcpaconsent_dialer_timestamp string, "
        "busfunctionconsent_promotional_tcpaconsent_sms_indicator boolean, "
        "busfunctionconsent_promotional_tcpaconsent_sms_timestamp string, "
        "busfunctionconsent_servicing_indicator boolean, busfunctionconsent_servicing_timestamp string, "
        "busfunctionconsent_servicing_tcpaconsent_dialer_indicator boolean, "
        "busfunctionconsent_servicing_tcpaconsent_dialer_timestamp string, "
        "busfunctionconsent_servicing_tcpaconsent_sms_indicator boolean, "
        "busfunctionconsent_servicing_tcpaconsent_sms_timestamp string, phonetypename string, contactstatus string, "
        "smscode string, ipaddress string, customername string, roletype string, appid string, uaiid string, "
        "campaignid string, responsekeyword string, teammemberid string, sourcescreenname string, "
        "customeraccountlookupid string, source string, correlationid string, ext_updated_at string, "
        "contactstatuschangetimestamp string, createdat string, updatedat string, deletedat string",
    ),
    "cast_loss_report": (
        "source, column_name",
        "source string, column_name string, n_values bigint, n_lost bigint, example string",
    ),
    "catalog_contracts": (
        "community, schema_name, table_name, column_position",
        "community string, schema_name string, table_name string, column_position int, column_id bigint, "
        "column_name string, data_type string, is_nullable boolean",
    ),
    "check_column_count": (
        "file_id",
        "file_id bigint, n_expected int, n_actual int, missing_columns array<string>",
    ),
    "check_column_order": (
        "file_id, column_position",
        "file_id bigint, column_position int, expected_name string, actual_name string",
    ),
    "check_column_set": (
        "file_id, column_name",
        "file_id bigint, column_name string, problem string",
    ),
    "check_nullability": (
        "file_id, column_name",
        "file_id bigint, column_name string, n_null bigint, n_records bigint, first_line_no int",
    ),
    "check_value_types": (
        "file_id, column_name",
        "file_id bigint, column_name string, expected_type string, n_checked bigint, n_bad bigint, first_line_no int, "
        "first_value string",
    ),
    "clean_landed_strings": (
        "file_id, line_no, column_name",
        "file_id bigint, line_no int, column_name string, raw_value string, clean_value string, word_value string",
    ),
    "consent_field_census": (
        "field_path, json_type",
        "field_path string, json_type string, n_lines bigint, first_batch string, last_batch string, declared boolean",
    ),
    "consent_history_change_set": (
        "phone_no, effective_ts",
        "record_id bigint, version_id bigint, id string, phone_no string, source_channel string, "
        "national_dnc_yn string, promo_consent_yn string, promo_consent_ts timestamp, promo_dialer_consent_yn string, "
        "promo_dialer_consent_ts timestamp, promo_sms_consent_yn string, promo_sms_consent_ts timestamp, "
        "servicing_consent_yn string, servicing_consent_ts timestamp, servicing_dialer_consent_yn string, "
        "servicing_dialer_consent_ts timestamp, servicing_sms_consent_yn string, servicing_sms_consent_ts timestamp, "
        "phone_type string, contact_status string, sms_cd string, ip_address string, customer_name string, "
        "role_type string, application_id bigint, uai_id bigint, campaign_id string, response_keyword string, "
        "team_member_id string, source_screen_name string, customer_account_lookup_id bigint, source string, "
        "correlation_id string, external_update_ts timestamp, contact_status_update_ts timestamp, "
        "effective_ts timestamp, update_ts timestamp, delete_ts timestamp, created_by string, "
        "record_created_ts timestamp, update_by string, record_update_ts timestamp, expiration_ts timestamp, "
        "current_yn string, year_effective_timestamp int, month_effective_timestamp int",
    ),
    "consent_history_merge": (
        "record_id, version_id",
        "record_id bigint, version_id bigint, id string, phone_no string, source_channel string, "
        "national_dnc_yn string, promo_consent_yn string, promo_consent_ts timestamp, promo_dialer_consent_yn string, "
        "promo_dialer_consent_ts timestamp, promo_sms_consent_yn string, promo_sms_consent_ts timestamp, "
        "servicing_consent_yn string, servicing_consent_ts timestamp, servicing_dialer_consent_yn string, "
        "servicing_dialer_consent_ts timestamp, servicing_sms_consent_yn string, servicing_sms_consent_ts timestamp, "
        "phone_type string, contact_status string, sms_cd string, ip_address string, customer_name string, "
        "role_type string, application_id bigint, uai_id bigint, campaign_id string, response_keyword string, "
        "team_member_id string, source_screen_name string, customer_account_lookup_id bigint, source string, "
        "correlation_id string, external_update_ts timestamp, contact_status_update_ts timestamp, "
        "effective_ts timestamp, update_ts timestamp, delete_ts timestamp, created_by string, "
        "record_created_ts timestamp, update_by string, record_update_ts timestamp, expiration_ts timestamp, "
        "current_yn string, year_effective_timestamp int, month_effective_timestamp int",
    ),
    "consent_ingest": (
        "line_id",
        "line_id bigint, batch_id string, id string, phonenumber string, sourcechannel string, "
        "nationaldncregindicator boolean, busfunctionconsent_promotional_indicator boolean, "
        "busfunctionconsent_promotional_timestamp string, "
        "busfunctionconsent_promotional_tcpaconsent_dialer_indicator boolean, "
        "busfunctionconsent_promotional_tcpaconsent_dialer_timestamp string, "
        "busfunctionconsent_promotional_tcpaconsent_sms_indicator boolean, "
        "busfunctionconsent_promotional_tcpaconsent_sms_timestamp string, "
        "busfunctionconsent_servicing_indicator boolean, busfunctionconsent_servicing_timestamp string, "
        "busfunctionconsent_servicing_tcpaconsent_dialer_indicator boolean, "
        "busfunctionconsent_servicing_tcpaconsent_dialer_timestamp string, "
        "busfunctionconsent_servicing_tcpaconsent_sms_indicator boolean, "
        "busfunctionconsent_servicing_tcpaconsent_sms_timestamp string, phonetypename string, contactstatus string, "
        "smscode string, ipaddress string, customername string, roletype string, appid string, uaiid string, "
        "campaignid string, responsekeyword string, teammemberid string, sourcescreenname string, "
        "customeraccountlookupid string, source string, correlationid string, ext_updated_at string, "
        "contactstatuschangetimestamp string, createdat string, updatedat string, deletedat string",
    ),
    "consent_line_quarantine": (
        "line_id",
        "line_id bigint, batch_id string, reject_reason string, kept_line_id bigint, line_text string",
    ),
    "consent_lines_to_history": (
        "line_id, version_id",
        "line_id bigint, version_id bigint, phone_no string, effective_ts timestamp, expiration_ts timestamp, "
        "current_yn string, created_by string, national_dnc_yn string, promo_consent_yn string, "
        "promo_dialer_consent_yn string, promo_sms_consent_yn string, servicing_consent_yn string, "
        "servicing_dialer_consent_yn string, servicing_sms_consent_yn string",
    ),
    "consent_schema_violations": (
        "line_id, field_path",
        "line_id bigint, field_path string, violation string, found_type string",
    ),
    "consent_snapshot_as_of": (
        "phone_no",
        "phone_no string, version_id bigint, effective_ts timestamp, national_dnc_yn string, promo_consent_yn string, "
        "promo_dialer_consent_yn string, promo_sms_consent_yn string, servicing_consent_yn string, "
        "servicing_dialer_consent_yn string, servicing_sms_consent_yn string, changed_since boolean",
    ),
    "consent_time_format_check": (
        "line_id, field_path",
        "line_id bigint, field_path string, raw_text string, has_event_time boolean",
    ),
    "contact_consent_check": (
        "attempt_id, phone_no, purpose, channel, attempted_at",
        "attempt_id string, phone_no string, purpose string, channel string, attempted_at timestamp, "
        "version_id bigint, verdict string",
    ),
    "contact_permissions": (
        "phone_no, purpose, channel",
        "phone_no string, purpose string, channel string, decision string, version_id bigint",
    ),
    "daily_consent_counts": (
        "calendar_day",
        "calendar_day date, n_phones bigint, n_promo bigint, n_servicing bigint, n_dnc bigint, n_opt_ins bigint, "
        "n_opt_outs bigint",
    ),
    "dedupe_consent_statements": (
        "record_id",
        "record_id bigint, batch_id string, phone_no string, effective_ts timestamp, n_copies bigint",
    ),
    "distinct_landed_records": (
        "file_id, line_no",
        "file_id bigint, line_no int, feed string, n_copies bigint, n_files bigint",
    ),
    "duplicate_version_keys": (
        "version_id",
        "version_id bigint, phone_no string, effective_ts timestamp, n_rows bigint, n_states bigint, is_last boolean",
    ),
    "effective_table_tags": (
        "schema_name, table_name, tag_key",
        "schema_name string, table_name string, tag_key string, tag_value string, ticket_id string, n_tickets bigint, "
        "n_values bigint",
    ),
    "email_prefs_history": (
        "email, effective_ts",
        "email string, effective_ts timestamp, expiration_ts timestamp, current_yn string, statements string, "
        "rate_alerts string, surveys string, newsletter string",
    ),
    "fill_absent_fields": (
        "file_id, line_no, column_name",
        "file_id bigint, line_no int, column_name string, field_value string, was_absent boolean",
    ),
    "find_empty_columns": (
        "file_id, column_name",
        "file_id bigint, column_name string, row_count bigint, n_empty_columns int",
    ),
    "flat_ddl_tag_changes": (
        "schema_name, table_name, column_name",
        "schema_name string, table_name string, column_name string, sensitivity string, previous_sensitivity string, "
        "change_kind string, file_path string, in_catalog boolean",
    ),
    "flatten_landed_json": (
        "file_id, line_no",
        "file_id bigint, line_no int, email string, version bigint, deliverylogid string, campaignid string, "
        "source string, updated_at timestamp, customer_type string, verified boolean, "
        "contact_preferences_statements string, contact_preferences_rate_alerts string, "
        "contact_preferences_surveys string, contact_preferences_newsletter string, "
        "contact_preferences_quiet_from_hour bigint, contact_preferences_quiet_to_hour bigint",
    ),
    "fresh_dated_export": (
        "phone_no",
        "export_date string, phone_no string, version_id bigint, effective_ts timestamp, national_dnc_yn string, "
        "promo_consent_yn string, promo_dialer_consent_yn string, promo_sms_consent_yn string, "
        "servicing_consent_yn string, servicing_dialer_consent_yn string, servicing_sms_consent_yn string",
    ),
    "gate_batch_verdicts": (
        "feed, batch_id",
        "feed string, batch_id string, n_files bigint, failed_files array<string>, failed_checks array<string>, "
        "n_records bigint, n_published bigint, passed boolean",
    ),
    "governance_coverage": (
        "schema_name, table_name",
        "schema_name string, table_name string, n_columns bigint, n_sensitive bigint, n_non_sensitive bigint, "
        "manifest_path string, n_documented bigint, n_sensitive_undocumented bigint",
    ),
    "header_layout_drift": (
        "first_file_id",
        "first_file_id bigint, feed string, n_files bigint, n_columns int, first_seen timestamp, last_seen timestamp, "
        "added_columns array<string>, dropped_columns array<string>",
    ),
    "history_change_counts": (
        "batch_id",
        "job_name string, batch_id string, n_records bigint, n_new bigint, n_update bigint, n_unchanged bigint, "
        "n_backdated bigint, n_other_rejects bigint, n_phones_changed bigint",
    ),
    "history_change_set_strict": (
        "phone_no, effective_ts",
        "record_id bigint, version_id bigint, phone_no string, effective_ts timestamp, expiration_ts timestamp, "
        "current_yn string, national_dnc_yn string, promo_consent_yn string, promo_dialer_consent_yn string, "
        "promo_sms_consent_yn string, servicing_consent_yn string, servicing_dialer_consent_yn string, "
        "servicing_sms_consent_yn string",
    ),
    "history_column_changes": (
        "version_id, column_name",
        "version_id bigint, column_name string, phone_no string, effective_ts timestamp, old_value string, "
        "new_value string",
    ),
    "history_initial_load": (
        "phone_no, version_no",
        "phone_no string, version_no bigint, record_id bigint, effective_ts timestamp, expiration_ts timestamp, "
        "current_yn string, delete_ts timestamp, national_dnc_yn string, promo_consent_yn string, "
        "promo_dialer_consent_yn string, promo_sms_consent_yn string, servicing_consent_yn string, "
        "servicing_dialer_consent_yn string, servicing_sms_consent_yn string",
    ),
    "history_integrity_audit": (
        "version_id, fault",
        "version_id bigint, fault string, phone_no string",
    ),
    "history_on_existing_lake": (
        "phone_no, effective_ts",
        "version_id bigint, id string, phone_no string, source_channel string, national_dnc_yn string, "
        "promo_consent_yn string, promo_consent_ts timestamp, promo_dialer_consent_yn string, "
        "promo_dialer_consent_ts timestamp, promo_sms_consent_yn string, promo_sms_consent_ts timestamp, "
        "servicing_consent_yn string, servicing_consent_ts timestamp, servicing_dialer_consent_yn string, "
        "servicing_dialer_consent_ts timestamp, servicing_sms_consent_yn string, servicing_sms_consent_ts timestamp, "
        "phone_type string, contact_status string, sms_cd string, ip_address string, customer_name string, "
        "role_type string, application_id bigint, uai_id bigint, campaign_id string, response_keyword string, "
        "team_member_id string, source_screen_name string, customer_account_lookup_id bigint, source string, "
        "correlation_id string, external_update_ts timestamp, contact_status_update_ts timestamp, "
        "effective_ts timestamp, update_ts timestamp, delete_ts timestamp, created_by string, "
        "record_created_ts timestamp, update_by string, record_update_ts timestamp, expiration_ts timestamp, "
        "current_yn string, year_effective_timestamp int, month_effective_timestamp int",
    ),
    "history_record_routing": (
        "record_id",
        "record_id bigint, phone_no string, event_ts timestamp, outcome string, current_version_id bigint",
    ),
    "history_repair": (
        "version_id",
        "version_id bigint, phone_no string, repair_action string, new_expiration_ts timestamp, new_current_yn string",
    ),
    "history_replay_batches": (
        "record_id, version_id",
        "record_id bigint, version_id bigint, phone_no string, effective_ts timestamp, expiration_ts timestamp, "
        "current_yn string, created_by string, update_by string, national_dnc_yn string, promo_consent_yn string, "
        "promo_dialer_consent_yn string, promo_sms_consent_yn string, servicing_consent_yn string, "
        "servicing_dialer_consent_yn string, servicing_sms_consent_yn string",
    ),
    "history_splice_late": (
        "phone_no, effective_ts",
        "phone_no string, effective_ts timestamp, record_id bigint, version_id bigint, expiration_ts timestamp, "
        "current_yn string, national_dnc_yn string, promo_consent_yn string, promo_dialer_consent_yn string, "
        "promo_sms_consent_yn string, servicing_consent_yn string, servicing_dialer_consent_yn string, "
        "servicing_sms_consent_yn string",
    ),
    "history_version_numbers": (
        "version_id",
        "version_id bigint, phone_no string, version_no bigint, n_versions bigint, is_latest boolean, "
        "last_touched_ts timestamp",
    ),
    "impute_vehicle_value": (
        "file_id, line_no",
        "file_id bigint, line_no int, loan_num string, reported_value decimal(18,2), estimated_value double",
    ),
    "incomplete_records": (
        "file_id, line_no",
        "file_id bigint, line_no int, reject_class string, null_columns array<string>, empty_columns array<string>, "
        "placeholder_columns array<string>, filled_values array<string>",
    ),
    "infer_json_columns": (
        "file_id, column_name",
        "file_id bigint, column_name string, inferred_type string, n_values bigint, n_null bigint, n_absent bigint",
    ),
    "ingest_batch_summary": (
        "batch_id",
        "batch_id string, n_files bigint, n_lines bigint, n_malformed bigint, n_empty_field bigint, n_zero_id bigint, "
        "n_schema_mismatch bigint, n_duplicate bigint, n_kept bigint, failed boolean",
    ),
    "landed_column_profile": (
        "feed, column_name",
        "feed string, column_name string, n_records bigint, n_null bigint, n_placeholder bigint, n_distinct bigint, "
        "max_length int, suggested_type string, suggested_nullable boolean",
    ),
    "landed_hard_gate": (
        "file_id",
        "file_id bigint, feed string, batch_id string, verdict string, n_records bigint, n_rejected bigint, "
        "n_published bigint",
    ),
    "landed_soft_audit": (
        "file_id",
        "file_id bigint, feed string, batch_id string, verdict string, n_records bigint, n_malformed bigint, "
        "n_incomplete bigint",
    ),
    "landing_inventory": (
        "file_id",
        "file_id bigint, feed string, batch_id string, file_path string, size_bytes bigint, content_bytes bigint, "
        "size_matches boolean, fingerprint string, copy_of bigint",
    ),
    "lineage_changes": (
        "file_path, column_name",
        "file_path string, column_name string, previous_path string, change_kind string, old_logic string, "
        "new_logic string",
    ),
    "lineage_entries": (
        "file_path, entry_no",
        "file_path string, entry_no int, schema_name string, table_name string, column_name string, "
        "description string, transformation_logic string, in_catalog boolean",
    ),
    "linked_phone_groups": (
        "phone_no",
        "phone_no string, group_phone string, group_size bigint",
    ),
    "list_new_files": (
        "file_id",
        "file_id bigint, feed string, batch_id string, file_name string, file_format string, size_bytes bigint, "
        "modified_at timestamp, n_lines bigint",
    ),
    "load_freshness": (
        "schema_name, table_name",
        "schema_name string, table_name string, n_loads_today bigint, is_fresh boolean, last_load_end timestamp, "
        "days_behind int",
    ),
    "load_gaps": (
        "schema_name, table_name, gap_start",
        "schema_name string, table_name string, gap_start date, gap_end date, n_days int, still_open boolean",
    ),
    "load_volume_forecast": (
        "schema_name, table_name, load_day",
        "schema_name string, table_name string, load_day date, actual_rows bigint, expected_rows double, "
        "is_anomaly boolean",
    ),
    "loan_control_totals": (
        "report_date, outcome",
        "report_date date, outcome string, n_records bigint, n_loans bigint, total_principal decimal(38,2), "
        "n_unreadable bigint",
    ),
    "loan_key_conflicts": (
        "loan_num, report_date",
        "loan_num string, report_date date, n_records bigint, n_files bigint, conflict_columns array<string>",
    ),
    "loan_latest_upsert": (
        "loan_num",
        "loan_num string, report_date date, primary_status string, principal_balance decimal(18,2), days_late bigint, "
        "file_id bigint, line_no int",
    ),
    "loan_report_diff": (
        "report_date, loan_num",
        "report_date date, loan_num string, previous_date date, change_kind string, old_status string, "
        "new_status string",
    ),
    "malformed_records": (
        "file_id, line_no",
        "file_id bigint, line_no int, problem string, n_fields int, n_expected int, line_text string",
    ),
    "masking_policy_lines": (
        "file_path, line_no",
        "file_path string, line_no int, schema_name string, table_name string, column_token string, "
        "policy_text string, sensitivity string",
    ),
    "null_regressions_last_known": (
        "record_id, flag_name",
        "record_id bigint, flag_name string, phone_no string, last_known_yn string, known_from_record_id bigint",
    ),
    "number_batch_records": (
        "line_id",
        "line_id bigint, batch_id string, source_file string, line_no int, record_no bigint",
    ),
    "object_tag_pairs": (
        "file_id, tag_key",
        "file_id bigint, tag_key string, tag_value string",
    ),
    "propagate_sensitivity": (
        "asset_id",
        "asset_id bigint, column_name string, hops int, origin_id bigint, is_tagged boolean",
    ),
    "purge_deleted_phones": (
        "phone_no",
        "phone_no string, version_id bigint, delete_ts timestamp, n_history bigint, n_prepared bigint, n_lines bigint",
    ),
    "redrive_failed_files": (
        "file_id",
        "file_id bigint, feed string, batch_id string, file_path string, first_verdict string, realigned boolean, "
        "final_verdict string, n_recovered bigint",
    ),
    "reject_review_sample": (
        "line_id",
        "line_id bigint, batch_id string, reject_reason string, sample_rank int, n_in_group bigint, line_text string",
    ),
    "repeated_event_ids": (
        "id",
        "id string, n_records bigint, n_batches bigint, n_variants bigint, first_record_id bigint, repeat_kind string",
    ),
    "sensitivity_by_column_name": (
        "column_name",
        "column_name string, last_sensitivity string, n_sensitive bigint, n_non_sensitive bigint, conflicting boolean",
    ),
    "stale_table_impact": (
        "schema_name, table_name",
        "schema_name string, table_name string, hops int, cause_schema string, cause_table string",
    ),
    "standardize_prepared": (
        "record_id",
        "record_id bigint, id string, phone_no string, source_channel string, national_dnc_yn string, "
        "promo_consent_yn string, promo_consent_ts timestamp, promo_dialer_consent_yn string, "
        "promo_dialer_consent_ts timestamp, promo_sms_consent_yn string, promo_sms_consent_ts timestamp, "
        "servicing_consent_yn string, servicing_consent_ts timestamp, servicing_dialer_consent_yn string, "
        "servicing_dialer_consent_ts timestamp, servicing_sms_consent_yn string, servicing_sms_consent_ts timestamp, "
        "phone_type string, contact_status string, sms_cd string, ip_address string, customer_name string, "
        "role_type string, application_id bigint, uai_id bigint, campaign_id string, response_keyword string, "
        "team_member_id string, source_screen_name string, customer_account_lookup_id bigint, source string, "
        "correlation_id string, external_update_ts timestamp, contact_status_update_ts timestamp, "
        "effective_ts timestamp, update_ts timestamp, delete_ts timestamp, year_effective_timestamp int, "
        "month_effective_timestamp int",
    ),
    "stream_attempt_counts": (
        "window_start, purpose, channel",
        "window_start timestamp, purpose string, channel string, n_attempts bigint, n_phones bigint",
    ),
    "stream_consent_history": (
        "line_id, version_id",
        "line_id bigint, version_id bigint, phone_no string, effective_ts timestamp, expiration_ts timestamp, "
        "current_yn string, created_by string, national_dnc_yn string, promo_consent_yn string, "
        "promo_dialer_consent_yn string, promo_sms_consent_yn string, servicing_consent_yn string, "
        "servicing_dialer_consent_yn string, servicing_sms_consent_yn string",
    ),
    "stream_current_consent": (
        "phone_no",
        "phone_no string, record_id bigint, effective_ts timestamp, national_dnc_yn string, promo_consent_yn string, "
        "promo_dialer_consent_yn string, promo_sms_consent_yn string, servicing_consent_yn string, "
        "servicing_dialer_consent_yn string, servicing_sms_consent_yn string",
    ),
    "stream_decode_avro": (
        "partition_no, offset_no",
        "partition_no int, offset_no bigint, decode_status string, registry_no bigint, site_id bigint, "
        "site_name string, region string, active boolean, capacity bigint",
    ),
    "stream_decode_json": (
        "partition_no, offset_no",
        "partition_no int, offset_no bigint, decode_status string, registry_no bigint, attempt_id string, "
        "phone_no string, purpose string, channel string, attempted_at timestamp, campaign_id string",
    ),
    "stream_file_gate": (
        "feed, landing_day, verdict",
        "feed string, landing_day date, verdict string, n_files bigint, n_records bigint, n_published bigint",
    ),
    "stream_reject_monitor": (
        "batch_id, sender",
        "batch_id string, sender string, n_lines bigint, n_rejected bigint, alert boolean",
    ),
    "stream_topic_latest": (
        "topic, partition_no, key_hex",
        "topic string, partition_no int, key_hex string, offset_no bigint, message_ts timestamp, value_hex string",
    ),
    "suggest_column_sensitivity": (
        "schema_name, table_name, column_name",
        "schema_name string, table_name string, column_name string, known_label string, suggested_label string, "
        "confidence double",
    ),
    "tag_columns_from_ddl": (
        "schema_name, table_name, column_name",
        "schema_name string, table_name string, column_name string, tag_key string, sensitivity string, "
        "file_path string, line_no int, applied boolean",
    ),
    "ticket_webhook_requests": (
        "partition_no, offset_no",
        "partition_no int, offset_no bigint, status_code int, ticket_id string, ticket_number string, "
        "priority string, requested_by string, database_name string, table_name string, tags array<string>",
    ),
    "topic_consume": (
        "topic, partition_no, offset_no",
        "topic string, partition_no int, offset_no bigint, key_text string, value_hex string, "
        "header_texts array<string>",
    ),
    "topic_publish": (
        "key_text",
        "topic string, key_text string, registry_no bigint, payload string",
    ),
    "user_state_history": (
        "user_id, version_no",
        "user_id bigint, version_no bigint, event_id bigint, event_type string, effective_ts timestamp_ntz, "
        "expiration_ts timestamp_ntz, current_yn string",
    ),
}
