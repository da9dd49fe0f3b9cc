"""Reference register reports. `tables` maps table names to rows as dicts, in column order."""

import json
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from tests.brute.text import analyse, commas, format_tsvector

ENTITY_KINDS = {
    "object": ("address_objects", "name", "object_types", None),
    "house": ("houses", "housenum", "house_types", "housetype"),
    "apartment": ("apartments", "number", "apartment_types", "aparttype"),
    "room": ("rooms", "number", "room_types", "roomtype"),
}
ENTITY_TABLES = [table for table, *_ in ENTITY_KINDS.values()]
TYPE_TABLES = [type_table for _, _, type_table, _ in ENTITY_KINDS.values()]
LEVELS = {
    1: "region",
    2: "district",
    5: "town",
    6: "settlement",
    7: "territory",
    8: "street",
}
LEVEL_COLUMNS = [*LEVELS.values(), "house", "apartment", "room"]


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def nulls_first_key(value):
    if isinstance(value, list):
        return (1, [nulls_first_key(element) for element in value])
    return (0,) if value is None else (1, value)


def get_latest_record(rows):
    return max(
        rows, key=lambda row: (row["updatedate"], nulls_first_key(list(row.values())))
    )


def deduplicate_by_id(rows):
    rows_by_id = group_by(rows, "id_")
    return {
        id_: get_latest_record(group)
        for id_, group in rows_by_id.items()
        if id_ is not None
    }


def is_current(row):
    return row["isactive"] and row["isactual"]


def region(code):
    is_valid = code and re.fullmatch("[0-9]+", code) and 1 <= int(code) <= 100
    return str(int(code)) if is_valid else None


def parse_level(text):
    return int(text) if re.fullmatch(" *[-+]?[0-9]+ *", text) else None


def current_versions(tables):
    for kind, (table, name_column, *_) in ENTITY_KINDS.items():
        for rows in group_by(filter(is_current, tables[table]), "objectid").values():
            row = get_latest_record(rows)
            yield row | {
                "kind": kind,
                "name": row[name_column],
                "current_rows": len(rows),
            }


def labelled_versions(tables):
    for kind, (table, name_column, type_table, type_column) in ENTITY_KINDS.items():
        for row in tables[table]:
            for type_ in tables[type_table]:
                if type_column:
                    is_match = row[type_column] == type_["id_"]
                else:
                    is_match = row["typename"] == type_["shortname"]
                    is_match = is_match and parse_level(row["level"]) == type_["level"]
                if is_match:
                    label = type_["name"].lower() + (
                        "" if row[name_column] is None else " " + row[name_column]
                    )
                    yield row | {"kind": kind, "type_id": type_["id_"], "label": label}


def best_label(candidates):
    def sort_key(candidate):
        tiebreakers = [
            candidate[key] for key in ("updatedate", "id_", "type_id", "label")
        ]
        return -list(ENTITY_KINDS).index(candidate["kind"]), tiebreakers

    return max(candidates, key=sort_key, default={"label": None, "kind": None})


def entity_labels(tables):
    candidates = group_by(
        filter(is_current, labelled_versions(tables)), "kind", "objectid"
    )
    return [best_label(group) for group in candidates.values()]


def node_labels(tables):
    labels = group_by(entity_labels(tables), "objectid")
    nodes = {}
    for objectid, versions in group_by(current_versions(tables), "objectid").items():
        named_versions = [
            version for version in versions if version["name"] is not None
        ]
        first = (named_versions or [{}])[0]
        label = best_label(labels.get(objectid, []))
        nodes[objectid] = {
            "objectid": objectid,
            "label": label["label"],
            "label_kind": label["kind"],
            "name": first.get("name"),
            "name_kind": first.get("kind"),
            "geo_name": (
                first["name"] if first.get("kind") in ("object", "house") else None
            ),
        }
    return nodes


def resolved_paths(tables):
    nodes = node_labels(tables)
    for row in tables["adm_hierarchy"]:
        for step_no, element in enumerate(row["path"] or [], 1):
            yield nodes.get(element, {}) | row | {
                "step_no": step_no,
                "element_id": element,
            }


def stop_words(tables):
    return {row["line"].strip(" \t\r\n").lower() for row in tables["stop_words"]} - {""}


def addresses(tables, **analyser_options):
    nodes = node_labels(tables)
    stop = stop_words(tables)
    for row in tables["adm_hierarchy"]:
        if row["path"] is None:
            continue
        resolved_nodes = [nodes[element] for element in row["path"] if element in nodes]
        labels, names, geo_names = (
            [node[key] for node in resolved_nodes if node[key] is not None]
            for key in ("label", "name", "geo_name")
        )
        vector = analyse(" ".join(names), stop, **analyser_options)
        record = {key: row[key] for key in ("isactive", "updatedate", "objectid")}
        yield row | {
            "regioncode": region(row["regioncode"]),
            "given_code": row["regioncode"],
            "fulladdress": ", ".join(labels),
            "label_count": len(labels),
            "geocoder_text": " ".join(geo_names),
            "names": " ".join(names),
            "vector": vector,
            "fts": format_tsvector(vector),
            "lexeme_count": len(vector),
            "record_json": json.dumps(
                record | {"id": row["id_"]}, separators=",:", default=str
            ),
        }


def refusals(row):
    violations = {
        "fulladdress:length": len(row["fulladdress"]) > 1000,
        "geocoder_text:length": len(row["geocoder_text"]) > 500,
        "regioncode:region": not row["regioncode"],
    }
    return commas(filter(violations.get, violations))


def search_rows(tables, **analyser_options):
    return [row for row in addresses(tables, **analyser_options) if not refusals(row)]


def quarantined_rows(tables):
    for row in filter(refusals, addresses(tables)):
        yield row | {
            "regioncode": row["regioncode"] or row["given_code"],
            "reasons": refusals(row),
        }


def search_row_copies(tables):
    keys = ("regioncode", "fulladdress", "geocoder_text", "fts", "record_json")
    for rows in group_by(search_rows(tables), *keys).values():
        yield rows[0] | {"partitioned_copies": len(rows), "flat_copies": len(rows)}


def current_placements(tables):
    placements = {}
    active_rows = (row for row in tables["adm_hierarchy"] if row["isactive"])
    for objectid, rows in group_by(active_rows, "objectid").items():
        row = get_latest_record(rows)
        placements[objectid] = row | {
            "regioncode": region(row["regioncode"]),
            "path_ids": None if row["path"] is None else commas(row["path"]),
            "active_rows": len(rows),
        }
    return placements


def address_levels(tables):
    versions = group_by(current_versions(tables), "objectid")
    levels_by_id = {}
    for objectid, row in current_placements(tables).items():
        if row["path"] is not None:
            levels_by_id[objectid] = {
                "objectid": objectid,
                "regioncode": row["regioncode"],
            }
            for version in (
                v for element in row["path"] for v in versions.get(element, [])
            ):
                is_object = version["kind"] == "object"
                column = (
                    LEVELS.get(parse_level(version["level"]))
                    if is_object
                    else version["kind"]
                )
                levels_by_id[objectid][column] = version["name"]
    return levels_by_id


def lookup_addresses(tables):
    requested_ids = {
        request["chosen_objectid"] for request in tables["address_requests"]
    } - {None}
    addresses_by_id = group_by(
        addresses(tables | {"adm_hierarchy": current_placements(tables).values()}),
        "objectid",
    )
    return [
        addresses_by_id.get(objectid, [{"objectid": objectid}])[0]
        for objectid in requested_ids
    ]


def municipal_paths(tables):
    active_by_id = group_by(
        (row for row in tables["mun_hierarchy"] if row["isactive"]), "objectid"
    )
    return {
        objectid: get_latest_record(rows)["path"]
        for objectid, rows in active_by_id.items()
    }


def make_ancestor_lookup(objects, level):
    """Return a function mapping a path to its last current object at `level`, or an empty dict."""
    current = (
        get_latest_record(rows)
        for rows in group_by(filter(is_current, objects), "objectid").values()
    )
    at_level = {
        obj["objectid"]: obj for obj in current if parse_level(obj["level"]) == level
    }
    return lambda path: next(
        (at_level[id_] for id_ in reversed(path or []) if id_ in at_level), {}
    )


def municipal_levels(tables):
    units = tables["municipal_objects"]
    paths = municipal_paths(tables)
    unit_tables = {"address_objects": units, "object_types": tables["municipal_types"]}
    nodes = [
        *node_labels(defaultdict(list, unit_tables)).values(),
        *node_labels(tables).values(),
    ]
    labels = {
        node["objectid"]: node["label"] for node in nodes if node["label"] is not None
    }
    get_district = make_ancestor_lookup(units, 3)
    get_municipality = make_ancestor_lookup(units, 4)
    for objectid, row in address_levels(tables).items():
        if (path := paths.get(objectid)) is not None:
            row["municipal_district"] = get_district(path).get("name")
            row["municipality"] = get_municipality(path).get("name")
            row["municipal_address"] = ", ".join(
                labels[id_] for id_ in path if id_ in labels
            )
        yield row


def division_crosswalk(tables):
    house_ids = {row["objectid"] for row in tables["houses"] if is_current(row)}
    get_district = make_ancestor_lookup(tables["address_objects"], 2)
    get_unit = make_ancestor_lookup(tables["municipal_objects"], 3)
    paths = municipal_paths(tables)
    rows = [
        {
            "regioncode": placement["regioncode"],
            "district_id": get_district(placement["path"]).get("objectid"),
            "district": get_district(placement["path"]).get("name"),
            "municipal_district_id": get_unit(paths.get(objectid)).get("objectid"),
            "municipal_district": get_unit(paths.get(objectid)).get("name"),
        }
        for objectid, placement in current_placements(tables).items()
        if objectid in house_ids and placement["path"] is not None
    ]
    by_district = group_by(rows, "regioncode", "district_id")
    by_unit = group_by(rows, "regioncode", "municipal_district_id")
    overlaps = group_by(rows, "regioncode", "district_id", "municipal_district_id")
    for (code, district_id, unit_id), group in overlaps.items():
        yield group[0] | {
            "house_count": len(group),
            "district_share": len(group) / len(by_district[code, district_id]),
            "municipal_share": len(group) / len(by_unit[code, unit_id]),
        }


def all_records(tables):
    for table in TYPE_TABLES + ENTITY_TABLES:
        overrides = {"name": None} if table in ENTITY_TABLES else {}
        yield from (row | overrides | {"table_name": table} for row in tables[table])


def object_lookup(tables):
    requested_ids = {
        request["chosen_objectid"] for request in tables["address_requests"]
    } - {None}
    matches = [
        row | {"kind": kind, "name": row[name_column], "is_current": is_current(row)}
        for kind, (table, name_column, *_) in ENTITY_KINDS.items()
        for row in tables[table]
        if row["objectid"] in requested_ids
    ]
    return matches + [
        {"objectid": id_}
        for id_ in requested_ids - {row["objectid"] for row in matches}
    ]


def region_scan(tables, regions=("7", "42")):
    for row in tables["adm_hierarchy"]:
        if region(row["regioncode"]) in regions:
            depth = None if row["path"] is None else len(row["path"])
            yield row | {"regioncode": region(row["regioncode"]), "depth": depth}


def primary_kind_by_objectid(tables):
    return {v["objectid"]: v["kind"] for v in reversed(list(current_versions(tables)))}


def subtree_counts(tables):
    kinds = primary_kind_by_objectid(tables)
    descendant_counts = Counter(
        (ancestor, kinds.get(objectid))
        for objectid, row in current_placements(tables).items()
        for ancestor in set(row["path"] or []) - {objectid}
    )
    for entity in current_versions(tables):
        if entity["kind"] == "object":
            yield entity | {
                f"{kind}_count": descendant_counts[entity["objectid"], kind]
                for kind in ENTITY_KINDS
            }


def region_summary(tables):
    kinds = primary_kind_by_objectid(tables)
    groups = defaultdict(list, {("all", "all"): []})
    for row in tables["adm_hierarchy"]:
        code = region(row["regioncode"]) or "invalid"
        for key in (
            (code, kinds.get(row["objectid"], "unknown")),
            (code, "all"),
            ("all", "all"),
        ):
            groups[key].append(row)
    for (code, kind), rows in groups.items():
        yield {
            "regioncode": code,
            "kind": kind,
            "row_count": len(rows),
            "active_count": sum(row["isactive"] for row in rows),
            "object_count": len({row["objectid"] for row in rows}),
            "latest_update": max((row["updatedate"] for row in rows), default=None),
        }


def _address_as_of(as_of_date, placements, labels_by_id):
    def filter_effective(rows):
        return [row for row in rows if row["startdate"] <= as_of_date < row["enddate"]]

    rows = [row for row in filter_effective(placements) if row["path"] is not None]
    if not rows:
        return {}
    row = get_latest_record(rows)
    labels = (
        best_label(filter_effective(labels_by_id.get(element, [])))["label"]
        for element in row["path"]
    )
    return row | {
        "fulladdress": ", ".join(label for label in labels if label is not None)
    }


def addresses_as_of(tables, as_of_date):
    labels_by_id = group_by(labelled_versions(tables), "objectid")
    groups = group_by(tables["adm_hierarchy"], "objectid").values()
    return filter(
        None,
        (_address_as_of(as_of_date, placements, labels_by_id) for placements in groups),
    )


def address_history(tables):
    labels_by_id = group_by(labelled_versions(tables), "objectid")
    for objectid, placements in group_by(tables["adm_hierarchy"], "objectid").items():
        path_versions = [
            v
            for row in placements
            for id_ in row["path"] or []
            for v in labels_by_id.get(id_, [])
        ]
        valid_from, previous_address = None, None
        for day in sorted(
            {
                row[bound]
                for row in placements + path_versions
                for bound in ("startdate", "enddate")
            }
        ):
            address = _address_as_of(day, placements, labels_by_id).get("fulladdress")
            if address != previous_address:
                if previous_address is not None:
                    period = {"valid_from": valid_from, "valid_to": day}
                    yield period | {
                        "objectid": objectid,
                        "fulladdress": previous_address,
                    }
                valid_from, previous_address = day, address


def sort_chronologically(versions):
    return sorted(versions, key=lambda row: (row["startdate"], row["id_"]))


def rename_history(tables):
    address_counts = Counter(
        id_
        for row in current_placements(tables).values()
        for id_ in set(row["path"] or [])
    )
    for versions in group_by(
        deduplicate_by_id(tables["address_objects"]).values(), "objectid"
    ).values():
        for old, new in pairwise(sort_chronologically(versions)):
            if old["name"] != new["name"]:
                yield new | {
                    "renamed_on": new["startdate"],
                    "old_name": old["name"],
                    "new_name": new["name"],
                    "address_count": address_counts[new["objectid"]],
                }


def entities_sharing_value(tables, column):
    rows = (row for row in search_rows(tables) if row["isactive"] and row[column])
    for group in group_by(rows, "regioncode", column).values():
        ids = {row["objectid"] for row in group}
        id_bounds = {"min_objectid": min(ids), "max_objectid": max(ids)}
        yield group[0] | id_bounds | {"object_count": len(ids)}


def duplicate_keys(tables):
    for table in [*TYPE_TABLES, *ENTITY_TABLES, "adm_hierarchy"]:
        for id_, rows in group_by(tables[table], "id_").items():
            if id_ is not None and len(rows) > 1:
                yield {
                    "table_name": table,
                    "id_": id_,
                    "row_count": len(rows),
                    "distinct_rows": len(set(map(repr, rows))),
                    "first_update": min(row["updatedate"] for row in rows),
                    "last_update": max(row["updatedate"] for row in rows),
                }


def unresolved_path_ids(tables):
    nodes = node_labels(tables)
    active_flags_by_id = defaultdict(list)
    known_ids = {row["objectid"] for table in ENTITY_TABLES for row in tables[table]}
    for row in tables["adm_hierarchy"]:
        for element in set(row["path"] or []) - {None}:
            active_flags_by_id[element].append(row["isactive"])
    for id_, active_flags in active_flags_by_id.items():
        if nodes.get(id_, {}).get("label") is None:
            reason = (
                "no_type"
                if id_ in nodes
                else "not_current" if id_ in known_ids else "unknown"
            )
            yield {
                "element_id": id_,
                "reason": reason,
                "row_count": len(active_flags),
                "active_row_count": sum(active_flags),
            }


def unplaced_entities(tables):
    placements_by_id = group_by(tables["adm_hierarchy"], "objectid")
    for version in current_versions(tables):
        rows = placements_by_id.get(version["objectid"], [])
        active_rows = [row for row in rows if row["isactive"]]
        if not any(row["path"] for row in active_rows):
            reason = "no_path" if active_rows else "inactive" if rows else "absent"
            yield version | {"reason": reason, "hierarchy_rows": len(rows)}


def hierarchy_faults(tables):
    def has_complete_path(row):
        return row and row["path"] and None not in row["path"]

    placements = current_placements(tables)
    for row in placements.values():
        path = row["path"]
        parent_id = row["parentobjid"] or None
        parent = placements.get(parent_id)
        if not has_complete_path(row):
            yield row | {"fault": "no_path"}
            continue
        codes = {row["regioncode"], parent and parent["regioncode"]}
        faults = {
            "wrong_end": path[-1] != row["objectid"],
            "repeated_id": len(set(path)) < len(path),
            "wrong_parent": ([None] + path)[-2] != parent_id,
            "missing_parent": parent_id and not parent,
            "wrong_prefix": has_complete_path(parent) and parent["path"] != path[:-1],
            "wrong_region": len(codes - {None}) == 2,
        }
        yield from (
            row | {"fault": fault} for fault, detected in faults.items() if detected
        )


def version_faults(tables):
    for table in [*ENTITY_TABLES, "adm_hierarchy"]:
        for versions in group_by(
            deduplicate_by_id(tables[table]).values(), "objectid"
        ).values():
            valid_ids, end_dates = {None, 0, *(row["id_"] for row in versions)}, []
            for row in sort_chronologically(versions):
                faults = [
                    f"bad_{link}"
                    for link in ("prev", "next")
                    if row[f"{link}id"] not in valid_ids
                ]
                if row["enddate"] < row["startdate"]:
                    faults.append("reversed_dates")
                else:
                    if end_dates and row["startdate"] != max(end_dates):
                        faults.append(
                            "overlap" if row["startdate"] < max(end_dates) else "gap"
                        )
                    end_dates.append(row["enddate"])
                yield from (
                    row | {"table_name": table, "fault": fault} for fault in faults
                )


def follow_links(start_id, rows_by_id, link_column):
    visited = [start_id]
    while target := rows_by_id[visited[-1]][link_column]:
        if target in visited:
            return "cyclic", None
        if target not in rows_by_id:
            return "broken", visited
        visited.append(target)
    return "complete", visited


def paths_from_parents(tables):
    placements = current_placements(tables)
    for objectid, row in placements.items():
        status, visited = follow_links(objectid, placements, "parentobjid")
        if status == "complete":
            path = visited[::-1]
            rebuilt = {
                "path_ids": commas(path),
                "depth": len(path),
                "agrees": path == row["path"],
            }
            yield {"objectid": objectid, "status": "rooted"} | rebuilt
        else:
            yield {"objectid": objectid, "status": status.replace("broken", "orphaned")}


def version_chains(tables):
    for table in ENTITY_TABLES:
        versions = deduplicate_by_id(tables[table])
        for id_, row in versions.items():
            status, visited = follow_links(id_, versions, "previd")
            result = row | {"table_name": table, "status": status}
            if visited:
                result["first_id"], result["steps_back"] = visited[-1], len(visited) - 1
                result["first_objectid"] = versions[visited[-1]]["objectid"]
            yield result


def duplicate_clusters(tables):
    objects = {
        v["objectid"]: v for v in current_versions(tables) if v["kind"] == "object"
    }
    placements = current_placements(tables)
    ids_by_match_key = defaultdict(list)
    for objectid, obj in objects.items():
        normalized_name = re.sub(
            "[ \t\u00a0]+", " ", obj["name"].lower().replace("ё", "е")
        ).strip(" ")
        parent_id = placements.get(objectid, {}).get("parentobjid")
        if obj["objectguid"]:
            ids_by_match_key[obj["objectguid"].lower()].append(objectid)
        if parent_id and normalized_name:
            ids_by_match_key[parent_id, obj["typename"], normalized_name].append(
                objectid
            )
    clusters = {objectid: {objectid} for objectid in objects}
    for linked_ids in ids_by_match_key.values():
        merged = set().union(*(clusters[objectid] for objectid in linked_ids))
        clusters |= dict.fromkeys(merged, merged)
    for objectid, cluster in clusters.items():
        if len(cluster) > 1:
            yield objects[objectid] | {
                "cluster_id": min(cluster),
                "cluster_size": len(cluster),
            }


def similar_names(tables):
    objects = filter(is_current, tables["address_objects"])
    names = {obj["name"].lower().replace("ё", "е") for obj in objects}
    trigrams = {
        name: {f"  {name} "[i : i + 3] for i in range(len(name) + 1)} for name in names
    }
    for a, b in combinations(sorted(names), 2):
        intersection_size = len(trigrams[a] & trigrams[b])
        similarity = intersection_size / (
            len(trigrams[a]) + len(trigrams[b]) - intersection_size
        )
        if similarity >= 0.6:
            yield {"name_a": a, "name_b": b, "similarity": similarity}
