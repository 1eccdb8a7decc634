"""Brute-force reference implementations of the ticket, manifest and lineage graph queries."""

import re
from collections import defaultdict

from lakeweir.queries import governance_sql
from tests.brute_force.values import (
    WHITESPACE,
    key_by,
    group_by,
    parse_json,
    parse_tags,
)

TABLE = key_by("schema_name", "table_name")
COLUMN_KEY = key_by("schema_name", "table_name", "column_name")


def after(description, label):
    if label not in (description or ""):
        return None
    return description.split(label, 1)[1].split("\n")[0].strip(WHITESPACE)


def request_of(ticket):
    raw_tags = after(ticket["description"], "Tags:")
    return {
        **ticket,
        "requested_by": ticket["sys_created_by"],
        "database_name": after(ticket["description"], "Database:"),
        "table_name": after(ticket["description"], "Table:"),
        "pairs": parse_tags(raw_tags or ""),
        "tags": (
            None
            if raw_tags is None
            else sorted(f"{key}:{value}" for key, value in parse_tags(raw_tags).items())
        ),
    }


def ticket_requests(lake):
    for request in map(request_of, lake["tickets"]):
        for key, value in request["pairs"].items() or [(None, None)]:
            yield {**request, "tag_key": key, "tag_value": value}


def ticket_webhook_requests(lake):
    tickets_by_id = {ticket["ticket_id"]: ticket for ticket in lake["tickets"]}
    for message in lake["topic_messages"]:
        if message["topic"] != "ticket-hooks":
            continue
        payload = parse_json(message["message_value"])
        if isinstance(payload, dict) and "body" in payload:
            payload = (
                parse_json(payload["body"])
                if isinstance(payload["body"], str)
                else payload["body"]
            )
        if not isinstance(payload, dict):
            response = {"status_code": 500, "error": "unreadable_event"}
        elif not payload.get("ticket_id"):
            response = {"status_code": 400, "error": "no_ticket_id"}
        elif (
            not isinstance(payload["ticket_id"], str)
            or payload["ticket_id"] not in tickets_by_id
        ):
            response = {"status_code": 500, "error": "unknown_ticket"}
        else:
            response = {
                "status_code": 200,
                **request_of(tickets_by_id[payload["ticket_id"]]),
            }
        yield defaultdict(lambda: None, {**message, **response})


def webhook_outcomes(lake):
    return ticket_webhook_requests(lake)


def assets_of_type(lake, asset_type):
    return {
        asset["asset_id"]: asset
        for asset in lake["catalog_assets"]
        if asset["asset_type"] == asset_type
    }


def catalog_tables(lake):
    return {
        (table["schema_name"], table["asset_name"])
        for table in assets_of_type(lake, "Table").values()
    }


def get_relation_edges(lake, relation_type):
    return {
        (row["source_id"], row["target_id"])
        for row in lake["catalog_relations"]
        if row["relation_type"] == relation_type
    }


def members(lake):
    """Map each column asset ID to its set of (schema, table, column) catalog keys."""
    tables = assets_of_type(lake, "Table")
    columns = assets_of_type(lake, "Column")
    column_keys_by_asset = defaultdict(set)
    for column_id, table_id in get_relation_edges(lake, "column_of"):
        if column_id in columns and table_id in tables:
            column_keys_by_asset[column_id].add(
                (
                    tables[table_id]["schema_name"],
                    tables[table_id]["asset_name"],
                    columns[column_id]["asset_name"].upper(),
                )
            )
    return column_keys_by_asset


def catalog_columns(lake):
    return set().union(*members(lake).values())


def column_tags(lake):
    return {
        COLUMN_KEY(tag): tag["sensitivity"]
        for tag in lake.sql(governance_sql.TAG_COLUMNS_FROM_DDL).to_pylist()
    }


def effective_table_tags(lake):
    accepted_requests = {
        row["ticket_id"]: row
        for row in ticket_webhook_requests(lake)
        if row["status_code"] == 200
    }
    tables = catalog_tables(lake)
    tag_history = defaultdict(list)
    for request in sorted(
        accepted_requests.values(), key=key_by("opened_at", "ticket_id")
    ):
        table = (request["database_name"], request["table_name"])
        for key, value in request["pairs"].items() if table in tables else []:
            tag_history[*table, key].append((value, request["ticket_id"]))
    return [
        (*key, *updates[-1], len(updates), len({value for value, _ in updates}))
        for key, updates in tag_history.items()
    ]


def parse_manifests(lake):
    """Yield each parseable manifest with its entries, oldest first."""
    for file in sorted(
        lake["governance_files"], key=key_by("modified_at", "file_path")
    ):
        items = parse_json(file["file_text"])
        items = items.get("_1") if isinstance(items, dict) else items
        if file["file_kind"] == "manifest" and isinstance(items, list):
            entries = [
                {"entry_no": entry_no, "column_name": item["transformed_column_name"]}
                | {
                    key: item[key] if isinstance(item.get(key), str) else None
                    for key in ("description", "transformation_logic")
                }
                for entry_no, item in enumerate(items)
                if isinstance(item, dict)
                and isinstance(item.get("transformed_column_name"), str)
            ]
            yield {**file, "entries": entries}


def lineage_entries(lake):
    catalog_keys = catalog_columns(lake)
    for manifest in parse_manifests(lake):
        for entry in manifest["entries"]:
            yield {
                **manifest,
                **entry,
                "in_catalog": (*TABLE(manifest), entry["column_name"].upper())
                in catalog_keys,
            }


def lineage_changes(lake):
    for manifests in group_by(parse_manifests(lake), TABLE).values():
        for previous, current in zip(manifests, manifests[1:]):
            old_logic, new_logic = (
                {
                    entry["column_name"]: entry["transformation_logic"]
                    for entry in manifest["entries"]
                }
                for manifest in (previous, current)
            )
            for name in old_logic | new_logic:
                change_type = (
                    "added"
                    if name not in old_logic
                    else "removed" if name not in new_logic else "logic_changed"
                )
                if change_type != "logic_changed" or old_logic[name] != new_logic[name]:
                    yield current["file_path"], name, previous[
                        "file_path"
                    ], change_type, old_logic.get(name), new_logic.get(name)


def governance_coverage(lake):
    latest_manifests = {TABLE(manifest): manifest for manifest in parse_manifests(lake)}
    tags = column_tags(lake)
    columns_by_table = group_by(catalog_columns(lake), lambda column: column[:2])
    for table in catalog_tables(lake):
        manifest = latest_manifests.get(table, {"entries": [], "file_path": None})
        documented_columns = {
            entry["column_name"].upper()
            for entry in manifest["entries"]
            if entry["description"]
        }
        labels = [tags.get(column) for column in columns_by_table[table]]
        undocumented_labels = [
            tags.get(column)
            for column in columns_by_table[table]
            if column[2] not in documented_columns
        ]
        column_counts = (
            len(labels),
            labels.count("SENSITIVE"),
            labels.count("NON_SENSITIVE"),
        )
        yield *table, *column_counts, manifest["file_path"], len(labels) - len(
            undocumented_labels
        ), undocumented_labels.count("SENSITIVE")


def compute_shortest_distances(sources, edges):
    distances = {source: (0, source) for source in sources}
    while True:
        previous_distances = dict(distances)
        for upstream, downstream in edges:
            if upstream in distances:
                candidate = (distances[upstream][0] + 1, distances[upstream][1])
                distances[downstream] = min(
                    distances.get(downstream, candidate), candidate
                )
        if distances == previous_distances:
            return distances


def propagate_sensitivity(lake):
    columns = assets_of_type(lake, "Column")
    tags = column_tags(lake)
    column_keys_by_asset = members(lake)
    labels = {
        asset_id: {tags[key] for key in column_keys_by_asset[asset_id] if key in tags}
        for asset_id in columns
    }
    edges = [
        (target, source)
        for source, target in get_relation_edges(lake, "derived_from")
        if source in columns and target in columns
    ]
    distances = compute_shortest_distances(
        [asset_id for asset_id in columns if "SENSITIVE" in labels[asset_id]], edges
    )
    return [
        (
            asset_id,
            columns[asset_id]["asset_name"].upper(),
            *hops_and_source,
            bool(labels[asset_id]),
        )
        for asset_id, hops_and_source in distances.items()
    ]


def stale_table_impact(lake):
    column_keys_by_asset = members(lake)
    stale_tables = [
        TABLE(row)
        for row in lake.sql(governance_sql.LOAD_FRESHNESS).to_pylist()
        if not row["is_fresh"]
    ]
    edges = [
        (upstream[:2], downstream[:2])
        for source, target in get_relation_edges(lake, "derived_from")
        for upstream in column_keys_by_asset[target]
        for downstream in column_keys_by_asset[source]
    ]
    return [
        (*table, hops, *stale_source)
        for table, (hops, stale_source) in compute_shortest_distances(
            stale_tables, edges
        ).items()
    ]


def parse_created_table_name(ddl):
    create_match = re.search(
        r"create[ \t\r\n]+(or[ \t\r\n]+replace[ \t\r\n]+)?table[ \t\r\n]+",
        ddl,
        re.I | re.A,
    )
    name_match = create_match and re.match(
        r"\w+(\.\w+)+", ddl[create_match.end() :], re.A
    )
    return name_match and tuple(name_match[0].split(".")[-2:])


def flat_ddl_tag_changes(lake):
    policy_lines = sorted(
        lake.sql(governance_sql.MASKING_POLICY_LINES).to_pylist(), key=key_by("line_no")
    )
    tagged_lines_by_file = group_by(
        [line for line in policy_lines if line["column_token"] and line["sensitivity"]],
        key_by("file_path"),
    )

    def get_sensitivity_tags(scripts):
        lines = [
            line
            for script in scripts
            for line in tagged_lines_by_file[script["file_path"],]
        ]
        return {line["column_token"].upper(): line["sensitivity"] for line in lines}

    tables = assets_of_type(lake, "Table")
    columns = assets_of_type(lake, "Column")
    catalog_keys = {
        (
            *key_by("schema_name", "asset_name")(tables[relation["target_id"]]),
            columns[relation["source_id"]]["asset_name"].upper(),
        )
        for relation in lake["catalog_relations"]
        if relation["relation_type"] == "column_of"
        and relation["target_id"] in tables
        and relation["source_id"] in columns
    }
    ddl_scripts = [
        file
        for file in lake["governance_files"]
        if file["file_kind"] == "ddl" and file["file_text"]
    ]
    for table, table_scripts in group_by(
        ddl_scripts, lambda script: parse_created_table_name(script["file_text"])
    ).items():
        *previous_scripts, latest_script = sorted(
            table_scripts, key=key_by("modified_at", "file_path")
        )
        new_tags = get_sensitivity_tags([latest_script])
        old_tags = get_sensitivity_tags(previous_scripts)
        for name in new_tags | old_tags if table else ():
            change_conditions = {
                "added": name not in old_tags,
                "dropped": name not in new_tags,
                "kept": new_tags.get(name) == old_tags.get(name),
            }
            change_type = next(
                (
                    change_type
                    for change_type, applies in change_conditions.items()
                    if applies
                ),
                "changed",
            )
            yield *table, name, new_tags.get(name), old_tags.get(
                name
            ), change_type, latest_script["file_path"], (*table, name) in catalog_keys
