"""Reference logic to read, validate and merge deliveries, parsing each file fully in memory."""

import re
from collections import Counter
from datetime import date
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from adresar.schema import TABLES
from tests.brute import register
from tests.brute.register import (
    ENTITY_TABLES,
    TYPE_TABLES,
    group_by,
    nulls_first_key,
    region,
)
from tests.brute.text import commas

ROUTES = {
    "object_types": ("AS_ADDR_OBJ_TYPES_[0-9]", "ADDRESSOBJECTTYPE"),
    "house_types": ("AS_HOUSE_TYPES_[0-9]", "HOUSETYPE"),
    "apartment_types": ("AS_APARTMENT_TYPES_[0-9]", "APARTMENTTYPE"),
    "room_types": ("AS_ROOM_TYPES_[0-9]", "ROOMTYPE"),
    "param_types": ("AS_PARAM_TYPES_[0-9]", "PARAMTYPE"),
    "address_objects": ("AS_ADDR_OBJ_[0-9]", "OBJECT"),
    "houses": ("AS_HOUSES_[0-9]", "HOUSE"),
    "apartments": ("AS_APARTMENTS_[0-9]", "APARTMENT"),
    "rooms": ("AS_ROOMS_[0-9]", "ROOM"),
    "adm_hierarchy": ("AS_ADM_HIERARCHY", "ITEM"),
}


def file_manifest(tables):
    for file in tables["dump_files"]:
        path = file["file_path"]
        routes = [
            (name, tag)
            for name, (pattern, tag) in ROUTES.items()
            if re.search(pattern, path)
        ]
        for table, tag in routes or [("ignored", None)]:
            size = len(file["content"].encode())
            yield file | {"table_name": table, "record_tag": tag, "size_bytes": size}


def routed(tables):
    return [file for file in file_manifest(tables) if file["record_tag"]]


def latest_files(tables):
    for files in group_by(routed(tables), "root_dir", "table_name").values():
        *older_files, latest_file = sorted(files, key=lambda file: file["file_path"])
        skipped_bytes = sum(file["size_bytes"] for file in older_files)
        yield latest_file | {"file_count": len(files), "skipped_bytes": skipped_bytes}


def attributes(element):
    pairs = element.attributes.items() if element.attributes else []
    return sorted(pair for pair in pairs if pair[0].partition(":")[0] != "xmlns")


def format_attributes(pairs):
    return "|".join(f"{name}={value}" for name, value in sorted(pairs))


@cache
def elements(content, tag):
    try:
        document = minidom.parseString(content.encode())
    except (ExpatError, LookupError):
        return None
    return [
        element
        for element in document.getElementsByTagNameNS("*", tag)
        if attributes(element)
    ]


def is_malformed(file):
    return elements(file["content"], file["record_tag"]) is None


def xml_records(tables):
    for file in routed(tables):
        for record_no, element in enumerate(
            elements(file["content"], file["record_tag"]) or [], 1
        ):
            pairs = [
                (re.sub("^(id|desc)$", r"\1_", n.lower()), v)
                for n, v in attributes(element)
            ]
            yield file | {
                "record_no": record_no,
                "element": element,
                "values": dict(pairs),
                "record_id": dict(pairs).get("id_"),
                "updatedate": dict(pairs).get("updatedate"),
                "field_count": len(pairs),
                "fields": format_attributes(pairs),
            }


def xml_children(tables):
    for record in xml_records(tables):
        children = [
            child for child in record["element"].childNodes if attributes(child)
        ]
        for tag in {child.localName for child in children}:
            formatted = [
                format_attributes(attributes(child))
                for child in children
                if child.localName == tag
            ]
            aggregates = {
                "child_count": len(formatted),
                "children": ";".join(formatted),
            }
            yield record | aggregates | {"child_tag": tag}


def attribute_profile(tables):
    for table, records in group_by(xml_records(tables), "table_name").items():
        for name in {name for record in records for name in record["values"]}:
            values = [
                record["values"][name] for record in records if name in record["values"]
            ]
            yield {
                "table_name": table,
                "field_name": name,
                "declared": any(field.name == name for field in TABLES[table]),
                "present_count": len(values),
                "absent_count": len(records) - len(values),
                "empty_count": values.count(""),
                "max_length": max(map(len, values)),
            }


def convert(text, data_type):
    """Parse `text` as `data_type`, raising ValueError or KeyError if it is invalid."""
    if data_type == "string":
        return text
    text = text.strip(" ")
    if data_type == "boolean":
        return {"1": True, "true": True, "0": False, "false": False}[text.lower()]
    if data_type == "date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return date.fromisoformat(text)
    if data_type == "array<bigint>" and " " not in text:
        return [convert(part, "bigint") for part in text.split(".")] if text else []
    bound = {"int": 2**31, "bigint": 2**63}[data_type]
    if re.fullmatch("[-+]?[0-9]+", text) and -bound <= int(text) < bound:
        return int(text)
    raise ValueError(text)


def validate_record(record):
    row, errors = {}, {}
    for name, data_type, required, max_length in TABLES[record["table_name"]]:
        text = row[name] = record["values"].get(name)
        if text is None:
            errors[name] = required and "missing"
        elif max_length and len(text) > max_length:
            errors[name] = "length"
        elif name == "regioncode":
            row[name] = region(text)
            errors[name] = not row[name] and "region"
        else:
            try:
                row[name] = convert(text, data_type)
            except (ValueError, KeyError):
                errors[name] = "type"
    return row, commas(
        sorted(f"{name}:{error}" for name, error in errors.items() if error)
    )


def rejected_records(tables):
    yield from (
        file | {"reasons": "file:malformed"}
        for file in routed(tables)
        if is_malformed(file)
    )
    for record in xml_records(tables):
        if reasons := validate_record(record)[1]:
            yield record | {"reasons": reasons}


def valid_rows(tables, table):
    validated = (
        validate_record(record)
        for record in xml_records(tables)
        if record["table_name"] == table
    )
    return [row for row, reasons in validated if not reasons]


def with_report_columns(row, table):
    """Return a typed row extended with the columns used by cross-table reports."""
    name = next(
        (row[key] for key in ("name", "housenum", "number") if key in row), None
    )
    type_id = next(
        (row[key] for key in ("housetype", "aparttype", "roomtype") if key in row), None
    )
    report_row = row | {
        "table_name": table,
        "name": name,
        "type_id": type_id,
        "text_value": name,
    }
    if row.get("path") is not None:
        report_row["path_ids"] = report_row["text_value"] = commas(row["path"])
        report_row["depth"] = len(row["path"])
    return report_row


def loaded_rows(tables, table_names=tuple(ROUTES)):
    for record in xml_records(tables):
        row, reasons = validate_record(record)
        if record["table_name"] in table_names and not reasons:
            yield with_report_columns(row, record["table_name"]) | {
                "file_path": record["file_path"]
            }


def resume_import(tables):
    records = xml_records(tables)
    counts = Counter(
        (r["file_path"], r["table_name"], not validate_record(r)[1]) for r in records
    )
    for file in routed(tables):
        yield file | {
            "status": "broken" if is_malformed(file) else "loaded",
            "rows_loaded": counts[file["file_path"], file["table_name"], True],
            "rows_rejected": counts[file["file_path"], file["table_name"], False],
        }


def append_dump(tables):
    for table in [*TYPE_TABLES, *ENTITY_TABLES, "adm_hierarchy"]:
        combined_rows = tables[table] + valid_rows(tables, table)
        yield {
            "table_name": table,
            "rows_before": len(tables[table]),
            "rows_added": len(combined_rows) - len(tables[table]),
            "rows_after": len(combined_rows),
            "distinct_ids": len({row["id_"] for row in combined_rows} - {None}),
            "latest_update": max(
                (row["updatedate"] for row in combined_rows), default=None
            ),
        }


def merge_table(tables, table, with_dump=True):
    """Yield (latest row, merge action) for each non-null `id_`."""
    stored_rows = tables[table]
    if table == "adm_hierarchy":
        stored_rows = [
            row | {"regioncode": region(row["regioncode"])} for row in stored_rows
        ]
        stored_rows = [row for row in stored_rows if row["regioncode"]]
    existing = group_by(stored_rows, "id_")
    incoming = group_by(valid_rows(tables, table) if with_dump else [], "id_")
    for id_ in (existing.keys() | incoming.keys()) - {None}:
        candidates = [(0, row) for row in existing.get(id_, [])] + [
            (1, row) for row in incoming.get(id_, [])
        ]
        _, row = max(
            candidates,
            key=lambda c: (c[1]["updatedate"], c[0], nulls_first_key([*c[1].values()])),
        )
        yield row, (
            "inserted"
            if id_ not in existing
            else "kept" if row in existing[id_] else "updated"
        )


def merge_report(tables, table_names):
    for table in table_names:
        yield from (
            with_report_columns(row, table) | {"action": action}
            for row, action in merge_table(tables, table)
        )


def tables_after_merge(tables, with_dump=True):
    table_names = [*ENTITY_TABLES, "adm_hierarchy"]
    return tables | {
        name: [row for row, _ in merge_table(tables, name, with_dump)]
        for name in table_names
    }


def refresh_search_table(tables):
    compare_cols = (
        "objectid",
        "regioncode",
        "fulladdress",
        "geocoder_text",
        "fts",
        "record_json",
    )
    before = group_by(register.search_rows(tables), "id_")
    for row in register.search_rows(tables_after_merge(tables)):
        previous_rows = before.get(row["id_"], [])
        is_unchanged = any(
            all(old[key] == row[key] for key in compare_cols) for old in previous_rows
        )
        yield row | {
            "outcome": "same" if is_unchanged else "changed" if previous_rows else "new"
        }


def dump_changes(tables):
    before, after = (
        group_by(
            register.current_versions(tables_after_merge(tables, with_dump)),
            "kind",
            "objectid",
        )
        for with_dump in (False, True)
    )
    for key in before.keys() | after.keys():
        (old,), (new,) = before.get(key, [{}]), after.get(key, [{}])
        if not (old and new and old["name"] == new["name"]):
            yield (old or new) | {
                "outcome": "renamed" if old and new else "added" if new else "retired",
                "old_id": old.get("id_"),
                "old_name": old.get("name"),
                "new_id": new.get("id_"),
                "new_name": new.get("name"),
            }
