"""Reference DuckDB SQL for the register reports, over views named after the dataset's tables.

Tests compare the Spark job output against these queries. DuckDB sorts nulls inside lists last, so
paths are compared with their null elements replaced by the lowest possible id.
"""

ENTITY_ROWS = """
    SELECT *, 'object' AS kind, 1 AS kind_no, 'address_objects' AS table_name FROM address_objects
    UNION ALL BY NAME
    SELECT *, housenum AS name, housetype AS type_id, 'house' AS kind, 2 AS kind_no,
           'houses' AS table_name FROM houses
    UNION ALL BY NAME
    SELECT *, number AS name, aparttype AS type_id, 'apartment' AS kind, 3 AS kind_no,
           'apartments' AS table_name FROM apartments
    UNION ALL BY NAME
    SELECT *, number AS name, roomtype AS type_id, 'room' AS kind, 4 AS kind_no,
           'rooms' AS table_name FROM rooms
"""

TYPE_ROWS = """
    SELECT *, 'object' AS kind, 'object_types' AS table_name FROM object_types
    UNION ALL BY NAME SELECT *, 'house' AS kind, 'house_types' AS table_name FROM house_types
    UNION ALL BY NAME
    SELECT *, 'apartment' AS kind, 'apartment_types' AS table_name FROM apartment_types
    UNION ALL BY NAME SELECT *, 'room' AS kind, 'room_types' AS table_name FROM room_types
"""

NORMALIZED_REGION_CODE = (
    "nullif(regexp_extract(regioncode, '^0*(100|[1-9][0-9]?)$', 1), '')"
)
LEVEL_NUMBER = "try_cast(regexp_extract(e.level, '^ *([-+]?[0-9]+) *$', 1) AS INTEGER)"
LATEST_FIRST_ORDER = """
    updatedate DESC, id_ DESC, objectid DESC, changeid DESC, previd DESC, nextid DESC,
    startdate DESC, enddate DESC, isactive DESC
"""
LATEST_ENTITY_FIRST_ORDER = f"""
    {LATEST_FIRST_ORDER}, objectguid DESC, isactual DESC, opertypeid DESC, name DESC, typename DESC,
    level DESC
"""

CURRENT_ENTITY_ROWS = f"""
    SELECT *, count(*) OVER (PARTITION BY kind, objectid) AS current_rows
    FROM ({ENTITY_ROWS}) WHERE isactive AND isactual
    QUALIFY row_number() OVER (PARTITION BY kind, objectid ORDER BY {LATEST_ENTITY_FIRST_ORDER}) = 1
"""

CURRENT_HIERARCHY_ROWS = f"""
    SELECT *, {NORMALIZED_REGION_CODE} AS region, count(*) OVER (PARTITION BY objectid) AS active_rows
    FROM adm_hierarchy WHERE isactive
    QUALIFY 1 = row_number() OVER (
        PARTITION BY objectid
        ORDER BY {LATEST_FIRST_ORDER}, parentobjid DESC, regioncode DESC, areacode DESC, citycode DESC,
            placecode DESC, plancode DESC, streetcode DESC,
            [coalesce(id, -9223372036854775807) FOR id IN path] DESC
    )
"""

ALL_RECORDS = f"""
    SELECT table_name, id_, updatedate, startdate, enddate, isactive, name, shortname, desc_
    FROM ({TYPE_ROWS})
    UNION ALL BY NAME
    SELECT table_name, id_, updatedate, startdate, enddate, isactive,
           objectid, changeid, previd, nextid
    FROM ({ENTITY_ROWS})
"""

OBJECT_LOOKUP = f"""
    SELECT objectid, kind, id_, objectguid, name, updatedate, isactive AND isactual AS is_current
    FROM (SELECT DISTINCT chosen_objectid AS objectid FROM address_requests)
    LEFT JOIN ({ENTITY_ROWS}) USING (objectid)
    WHERE objectid IS NOT NULL
"""

CURRENT_VERSIONS = f"""
    SELECT kind, objectid, id_, objectguid, updatedate, name, current_rows
    FROM ({CURRENT_ENTITY_ROWS})
"""

ENTITY_LABELS = f"""
    SELECT e.kind, e.objectid, e.id_, t.id_ AS type_id,
           concat_ws(' ', lower(t.name), e.name) AS label
    FROM ({ENTITY_ROWS}) e JOIN ({TYPE_ROWS}) t ON e.kind = t.kind AND CASE e.kind
        WHEN 'object' THEN e.typename = t.shortname AND {LEVEL_NUMBER} = t.level
        ELSE e.type_id = t.id_ END
    WHERE e.isactive AND e.isactual
    QUALIFY 1 = row_number() OVER (
        PARTITION BY e.kind, e.objectid
        ORDER BY e.updatedate DESC, e.id_ DESC, t.id_ DESC, label DESC
    )
"""

NODE_LABELS = f"""
    SELECT objectid,
           arg_min(label, kind_no) AS label,
           arg_min(kind, kind_no) FILTER (label IS NOT NULL) AS label_kind,
           arg_min(name, kind_no) AS name,
           arg_min(kind, kind_no) FILTER (name IS NOT NULL) AS name_kind,
           arg_min(name, kind_no) FILTER (kind_no <= 2) AS geo_name
    FROM ({CURRENT_ENTITY_ROWS}) LEFT JOIN ({ENTITY_LABELS}) USING (kind, objectid)
    GROUP BY objectid
"""

RESOLVED_PATHS = f"""
    SELECT steps.*, label, name, geo_name
    FROM (
        SELECT id_, objectid, generate_subscripts(path, 1)::INTEGER AS step_no,
               unnest(path) AS element_id
        FROM adm_hierarchy
    ) steps LEFT JOIN ({NODE_LABELS}) nodes ON nodes.objectid = element_id
"""

ADDRESS_ROWS = f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no FROM adm_hierarchy WHERE path IS NOT NULL
    ), texts AS (
        SELECT row_no, count(label) AS labels,
               string_agg(label, ', ' ORDER BY step_no) AS labelled,
               string_agg(name, ' ' ORDER BY step_no) AS bare_names,
               string_agg(geo_name, ' ' ORDER BY step_no) AS geo_names
        FROM (
            SELECT row_no, generate_subscripts(path, 1) AS step_no, unnest(path) AS objectid
            FROM numbered
        ) JOIN ({NODE_LABELS}) USING (objectid)
        GROUP BY row_no
    )
    SELECT *, coalesce(labelled, '') AS fulladdress, coalesce(geo_names, '') AS geocoder_text,
           coalesce(labels, 0)::INTEGER AS label_count
    FROM numbered LEFT JOIN texts USING (row_no)
"""

SEARCHABLE_ROWS = f"""
    SELECT * REPLACE ({NORMALIZED_REGION_CODE} AS regioncode) FROM ({ADDRESS_ROWS})
    WHERE {NORMALIZED_REGION_CODE} IS NOT NULL
      AND length(fulladdress) <= 1000 AND length(geocoder_text) <= 500
"""

FULL_ADDRESSES = f"SELECT id_, objectid, fulladdress, label_count FROM ({ADDRESS_ROWS})"

GEOCODER_TEXTS = f"SELECT id_, objectid, geocoder_text FROM ({ADDRESS_ROWS})"

GEOCODER_EXPORT = f"""
    SELECT regioncode, geocoder_text, count(DISTINCT objectid) AS object_count,
           min(objectid) AS min_objectid
    FROM ({SEARCHABLE_ROWS}) WHERE isactive AND geocoder_text != '' GROUP BY ALL
"""

CURRENT_PLACEMENTS = f"""
    SELECT objectid, id_, parentobjid, region AS regioncode,
           CASE WHEN path IS NOT NULL THEN coalesce(array_to_string(path, ','), '') END AS path_ids,
           active_rows
    FROM ({CURRENT_HIERARCHY_ROWS})
"""

ADDRESS_LEVELS = f"""
    SELECT steps.objectid, steps.region AS regioncode,
           arg_max_null(name, step_no) FILTER (level_no = 1) AS region,
           arg_max_null(name, step_no) FILTER (level_no = 2) AS district,
           arg_max_null(name, step_no) FILTER (level_no = 5) AS town,
           arg_max_null(name, step_no) FILTER (level_no = 6) AS settlement,
           arg_max_null(name, step_no) FILTER (level_no = 7) AS territory,
           arg_max_null(name, step_no) FILTER (level_no = 8) AS street,
           arg_max_null(name, step_no) FILTER (kind = 'house') AS house,
           arg_max_null(name, step_no) FILTER (kind = 'apartment') AS apartment,
           arg_max_null(name, step_no) FILTER (kind = 'room') AS room
    FROM (
        SELECT objectid, region, unnest(range(len(path) + 1)) AS step_no, unnest(path) AS element
        FROM ({CURRENT_HIERARCHY_ROWS})
    ) steps
    LEFT JOIN (SELECT *, {LEVEL_NUMBER} AS level_no FROM ({CURRENT_ENTITY_ROWS}) e) things
        ON things.objectid = element
    GROUP BY steps.objectid, steps.region
"""


def _nearest_ancestor_sql(
    placements_sql: str, objects_table: str, level: int, alias: str
) -> str:
    """Build SQL for the id and name of each entity's nearest current ancestor at `level`."""
    return f"""
        SELECT steps.objectid, arg_max(element, step_no) AS {alias}_id,
               arg_max(name, step_no) AS {alias}
        FROM (
            SELECT objectid, generate_subscripts(path, 1) AS step_no, unnest(path) AS element
            FROM ({placements_sql})
        ) steps JOIN (
            FROM {objects_table} WHERE isactive AND isactual
            QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY {LATEST_ENTITY_FIRST_ORDER}) = 1
        ) e ON e.objectid = element AND {LEVEL_NUMBER} = {level}
        GROUP BY steps.objectid
    """


_CURRENT_MUNICIPAL_HIERARCHY_ROWS = """
    FROM mun_hierarchy WHERE isactive
    QUALIFY 1 = row_number() OVER (
        PARTITION BY objectid
        ORDER BY updatedate DESC, id_ DESC, startdate DESC, enddate DESC,
            [coalesce(id, -9223372036854775807) FOR id IN path] DESC
    )
"""
_DISTRICTS = _nearest_ancestor_sql(
    CURRENT_HIERARCHY_ROWS, "address_objects", 2, "district"
)
_MUNICIPAL_DISTRICTS = _nearest_ancestor_sql(
    _CURRENT_MUNICIPAL_HIERARCHY_ROWS, "municipal_objects", 3, "municipal_district"
)

DIVISION_CROSSWALK = f"""
    SELECT region AS regioncode, district_id, district, municipal_district_id, municipal_district,
           count(*) AS house_count,
           count(*) / sum(count(*)) OVER (PARTITION BY region, district_id) AS district_share,
           count(*) / sum(count(*)) OVER (PARTITION BY region, municipal_district_id)
               AS municipal_share
    FROM ({CURRENT_HIERARCHY_ROWS})
    LEFT JOIN ({_DISTRICTS}) USING (objectid)
    LEFT JOIN ({_MUNICIPAL_DISTRICTS}) USING (objectid)
    WHERE path IS NOT NULL AND objectid IN (SELECT objectid FROM houses WHERE isactive AND isactual)
    GROUP BY region, district_id, district, municipal_district_id, municipal_district
"""

SUBTREE_COUNTS = f"""
    WITH things AS ({CURRENT_ENTITY_ROWS}), below AS (
        SELECT objectid AS descendant, first_kind, unnest(list_distinct(path)) AS ancestor
        FROM ({CURRENT_HIERARCHY_ROWS})
        JOIN (SELECT objectid, min(kind_no) AS first_kind FROM things GROUP BY 1) USING (objectid)
    )
    SELECT objectid, name,
           count(*) FILTER (first_kind = 1) AS object_count,
           count(*) FILTER (first_kind = 2) AS house_count,
           count(*) FILTER (first_kind = 3) AS apartment_count,
           count(*) FILTER (first_kind = 4) AS room_count
    FROM things LEFT JOIN below ON ancestor = objectid AND descendant != objectid
    WHERE kind = 'object' GROUP BY objectid, name
"""

REGION_SUMMARY = f"""
    WITH kinds AS (
        SELECT objectid, arg_min(kind, kind_no) AS known FROM ({CURRENT_ENTITY_ROWS}) GROUP BY 1
    ), described AS (
        SELECT *, coalesce({NORMALIZED_REGION_CODE}, 'invalid') AS region, coalesce(known, 'unknown') AS sort
        FROM adm_hierarchy LEFT JOIN kinds USING (objectid)
    )
    SELECT coalesce(region, 'all') AS regioncode, coalesce(sort, 'all') AS kind,
           count(*) AS row_count, count(*) FILTER (isactive) AS active_count,
           count(DISTINCT objectid) AS object_count, max(updatedate) AS latest_update
    FROM described GROUP BY ROLLUP (region, sort)
"""

RENAME_HISTORY = f"""
    WITH versions AS (
        SELECT * FROM address_objects
        QUALIFY row_number() OVER (PARTITION BY id_ ORDER BY {LATEST_ENTITY_FIRST_ORDER}) = 1
    ), touched AS (
        SELECT objectid, count(*) AS addresses
        FROM (SELECT unnest(list_distinct(path)) AS objectid FROM ({CURRENT_HIERARCHY_ROWS})) GROUP BY 1
    )
    SELECT id_, objectid, startdate AS renamed_on,
           lag(name) OVER (PARTITION BY objectid ORDER BY startdate, id_) AS old_name,
           name AS new_name, coalesce(addresses, 0) AS address_count
    FROM versions LEFT JOIN touched USING (objectid)
    QUALIFY old_name != new_name
"""
