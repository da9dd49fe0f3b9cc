"""The checks on the stored register, stated in DuckDB SQL. The tests hold the jobs to them."""

from adresar.queries.register_sql import (
    CURRENT_ENTITY_ROWS,
    ENTITY_ROWS,
    LATEST_FIRST_ORDER,
    NODE_LABELS,
    CURRENT_HIERARCHY_ROWS,
    SEARCHABLE_ROWS,
)
from adresar.schema import REGISTER_TABLES

DUPLICATE_KEYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, id_, count(*) AS row_count,
           count(DISTINCT whole_row) AS distinct_rows,
           min(updatedate) AS first_update, max(updatedate) AS last_update
    FROM {table} whole_row WHERE id_ IS NOT NULL GROUP BY id_ HAVING count(*) > 1
    """ for table in REGISTER_TABLES)

AMBIGUOUS_ADDRESSES = f"""
    SELECT regioncode, fulladdress, count(DISTINCT objectid) AS object_count,
           min(objectid) AS min_objectid, max(objectid) AS max_objectid
    FROM ({SEARCHABLE_ROWS}) WHERE isactive AND fulladdress != ''
    GROUP BY regioncode, fulladdress HAVING object_count > 1
"""

UNRESOLVED_PATH_IDS = f"""
    SELECT element_id,
           CASE WHEN nodes.objectid IS NOT NULL THEN 'no_type'
                WHEN filed.objectid IS NOT NULL THEN 'not_current' ELSE 'unknown' END AS reason,
           count(*) AS row_count, count(*) FILTER (isactive) AS active_row_count
    FROM (SELECT unnest(list_distinct(path)) AS element_id, isactive FROM adm_hierarchy)
    LEFT JOIN ({NODE_LABELS}) nodes ON nodes.objectid = element_id
    LEFT JOIN (SELECT DISTINCT objectid FROM ({ENTITY_ROWS})) filed ON filed.objectid = element_id
    WHERE element_id IS NOT NULL AND label IS NULL GROUP BY 1, 2
"""

UNPLACED_ENTITIES = f"""
    SELECT kind, things.objectid, name,
           CASE WHEN count(h.objectid) = 0 THEN 'absent'
                WHEN bool_or(h.isactive) THEN 'no_path' ELSE 'inactive' END AS reason,
           count(h.objectid) AS hierarchy_rows
    FROM ({CURRENT_ENTITY_ROWS}) things LEFT JOIN adm_hierarchy h ON h.objectid = things.objectid
    GROUP BY 1, 2, 3 HAVING count(*) FILTER (h.isactive AND len(path) > 0) = 0
"""

HIERARCHY_FAULTS = f"""
    WITH placed AS (
        SELECT *, nullif(parentobjid, 0) AS parent_id,
               coalesce(len(path) > 0 AND len(path) = list_count(path), false) AS whole
        FROM ({CURRENT_HIERARCHY_ROWS})
    ), checked AS (
        SELECT own.objectid, unnest(CASE WHEN NOT own.whole THEN ['no_path'] ELSE [
            if(own.path[-1] != own.objectid, 'wrong_end', NULL),
            if(list_unique(own.path) < len(own.path), 'repeated_id', NULL),
            if(own.path[-2] IS DISTINCT FROM own.parent_id, 'wrong_parent', NULL),
            if(own.parent_id IS NOT NULL AND parent.objectid IS NULL, 'missing_parent', NULL),
            if(parent.whole AND parent.path != own.path[:-2], 'wrong_prefix', NULL),
            if(parent.region != own.region, 'wrong_region', NULL)
        ] END) AS fault, own.id_
        FROM placed own LEFT JOIN placed parent ON parent.objectid = own.parent_id
    )
    SELECT * FROM checked WHERE fault IS NOT NULL
"""

VERSION_FAULTS = f"""
    WITH versions AS (
        SELECT * FROM (
            {ENTITY_ROWS}
            UNION ALL BY NAME SELECT *, 'adm_hierarchy' AS table_name FROM adm_hierarchy
        ) WHERE id_ IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY table_name, id_ ORDER BY {LATEST_FIRST_ORDER}) = 1
    ), in_context AS (
        SELECT *, list_append(list(id_) OVER (PARTITION BY table_name, objectid), 0) AS targets,
               max(enddate) FILTER (startdate <= enddate) OVER (
                   PARTITION BY table_name, objectid ORDER BY startdate, id_
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) AS covered
        FROM versions
    ), checked AS (
        SELECT table_name, id_, unnest([
            if(NOT list_contains(targets, previd), 'bad_prev', NULL),
            if(NOT list_contains(targets, nextid), 'bad_next', NULL),
            CASE WHEN enddate < startdate THEN 'reversed_dates'
                 WHEN startdate < covered THEN 'overlap' WHEN startdate > covered THEN 'gap' END
        ]) AS fault, objectid
        FROM in_context
    )
    SELECT * FROM checked WHERE fault IS NOT NULL
"""

SIMILAR_NAMES = """
    WITH names AS (
        SELECT DISTINCT replace(lower(name), 'ё', 'е') AS name
        FROM address_objects WHERE isactive AND isactual
    ), sets AS (
        SELECT name, list_distinct(
            [substr('  ' || name || ' ', i, 3) FOR i IN range(1, length(name) + 2)]
        ) AS grams FROM names
    ), members AS (
        SELECT name, len(grams) AS size, unnest(grams) AS gram FROM sets
    )
    SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM members a JOIN members b ON a.gram = b.gram AND a.name < b.name
    GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.6
"""
