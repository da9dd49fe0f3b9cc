"""Small synthetic registers for tests: a hand-written one and a randomized one with dirty data."""

import random
from datetime import UTC, date, datetime, timedelta
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from adresar import schema
from adresar.sources.dataset import SCHEMAS
from tests.brute.dump import ROUTES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}

BASE_TIMESTAMP = datetime(2024, 3, 20, tzinfo=UTC)
OPEN_END_DATE = date(2079, 6, 6)
SAMPLE_DATES = [
    date(1900, 1, 1),
    date(2015, 3, 1),
    date(2018, 1, 1),
    date(2018, 1, 2),
    date(2021, 8, 1),
]
PLACE_NAMES = [
    *(
        "Велмарская",
        "Велмарское",
        "Зурмель",
        "Зурмель-на-Увле",
        "Тормезина",
        "Тормезинка",
    ),
    *(
        "Ярвила Тормезина",
        "Зелёная",
        "ЗЕЛЕНАЯ",
        " Зелёная\u00a0 ",
        "8 Марта",
        "1-я Линия",
        "Вал",
    ),
    *('Д\'Арк "Мира", 7', "IKEA", "Майская", "Мира Мира", "", " ", "Мира " * 50),
]
PREMISES_NUMBERS = [
    "7",
    "7",
    "1",
    "2",
    "07",
    "7а",
    "4/2",
    "10-12",
    "1,2",
    "",
    " 7 ",
    "а",
]
QUERY_WORDS = [
    *(
        "велмарская",
        "ЗУРМЕЛЬ",
        "зурмель-на-увле",
        "тормезина",
        "тормезиной",
        "ярвила",
        "зеленая",
    ),
    *(
        "мира",
        "марта",
        "на",
        "ул.",
        "проспект",
        "7",
        "7",
        "1",
        "2",
        "7а",
        "4/2",
        "10-12",
        "ikea",
    ),
    *("зрумель", "торезина", "велмарсская", "тормезинко", "354000", "📦"),
]
STOP_WORD_LINES = [
    "на",
    "ул",
    " Вал\t",
    "а",
    "я",
    "",
    "дом\r",
    "ул",
    "р-н",
    "торговое место",
]


def make_row(table, **values):
    """Build a row for a declared table, overriding valid, current defaults with `values`."""
    defaults = {
        "updatedate": SAMPLE_DATES[-1],
        "startdate": SAMPLE_DATES[0],
        "enddate": OPEN_END_DATE,
        "changeid": 1,
    }
    defaults |= {"isactive": True, "isactual": True, "opertypeid": 10, "objectguid": ""}
    return {name: (defaults | values).get(name) for name in schema.columns(table)}


def format_xml_element(tag, values):
    def format_value(value):
        if isinstance(value, list):
            return ".".join(map(str, value))
        return str(int(value) if isinstance(value, bool) else value)

    attributes = (
        f" {name.rstrip('_').upper()}={quoteattr(format_value(value))}"
        for name, value in values.items()
        if value is not None
    )
    return f"<{tag}{''.join(attributes)}/>"


def get_xml_file_name(table, number=1):
    return f"{ROUTES[table][0].removesuffix('_[0-9]')}_{number}.XML"


def make_dump_file_row(path, content, modified_at=BASE_TIMESTAMP):
    root = path.split("/")[0]
    return {
        "file_path": path,
        "root_dir": root,
        "modified_at": modified_at,
        "content": content,
    }


def write_tables(folder, tables):
    """Write tables (lists of dicts) as a Parquet dataset. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [
            (column, ARROW_TYPES[type_])
            for column, type_ in map(str.split, ddl.split(", "))
        ]
        arrow_table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(arrow_table, f"{folder}/{name}.parquet")
    return str(folder)


def make_small_register():
    """Build a register of two regions with one active street each, small enough to verify by hand."""

    def make_table(name, columns, *rows):
        return {
            name: [
                make_row(name, **{"id_": row_id} | dict(zip(columns.split(), values)))
                for row_id, values in enumerate(rows, 1)
            ]
        }

    street_path = [20, 21, 22]
    paths = [[10, 11, 12, 100][:depth] for depth in range(1, 5)]
    paths += [[*street_path, 101, 200, 300][:depth] for depth in range(1, 7)]
    paths += [
        [*street_path, 102],
        [*street_path, 103],
        [*street_path, 104],
        [20, 21, 23, 105],
        [999],
    ]
    hierarchy_rows = (
        (p[-1], [0, *p][-2], "61" if 10 in p else "1", p, 105 not in p) for p in paths
    )
    stop_words = "а на я г город обл область респ республика ул улица д дом кв квартира линия р-н"
    return {
        **make_table(
            "object_types",
            "level shortname name",
            (1, "обл", "Область"),
            (1, "Респ", "Республика"),
            (5, "г", "Город"),
            (8, "пр-кт", "Проспект"),
            (8, "ул", "Улица"),
            (1, "г", "Город федерального значения"),
        ),
        **make_table(
            "house_types", "id_ name isactive", (2, "Дом"), (5, "Здание", False)
        ),
        **make_table("apartment_types", "id_ name", (2, "Квартира")),
        **make_table("room_types", "id_ name", (1, "Комната")),
        **make_table(
            "address_objects",
            "objectid name typename level isactive isactual",
            (10, "Ростовская", "обл", "1"),
            (11, "Ростов-на-Дону", "г", "5"),
            (12, "Михаила Нагибина", "пр-кт", "8"),
            (12, "Октября", "пр-кт", "8", False, False),
            (20, "Адыгея", "Респ", "1"),
            (21, "Майкоп", "г", "5"),
            (22, "Чкалова", "ул", "8"),
            (23, "Старая", "ул", "8", False),
        ),
        **make_table(
            "houses",
            "objectid housenum housetype addnum1",
            (100, "40а", 2),
            (101, "65", 2, "2"),
            (102, "7", None),
            (103, None, 2),
            (104, "12/3", 5),
            (105, "9", 2),
        ),
        **make_table("apartments", "objectid number aparttype", (200, "5", 2)),
        **make_table("rooms", "objectid number roomtype", (300, "1", 1)),
        **make_table(
            "adm_hierarchy",
            "objectid parentobjid regioncode path isactive",
            *hierarchy_rows,
        ),
        "stop_words": [
            {"line": word, "list_name": "all"} for word in stop_words.split()
        ],
    }


def write_delivery(folder, tables):
    """Write tables (lists of dicts) as the XML files of one delivery."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in tables.keys() & ROUTES.keys():
        records = "".join(
            format_xml_element(ROUTES[name][1], values) for values in tables[name]
        )
        (folder / get_xml_file_name(name)).write_text(f"<ALL>{records}</ALL>", "utf-8")
    return str(folder)


class RandomRegisterGenerator:
    """Generate all tables from one seed. Object IDs 1 to 40 are mostly places, the rest premises.

    Values are sampled from small pools, so ties, duplicates, cycles and similar names are common.
    Some of the XML is deliberately corrupted.
    """

    OBJECTIDS = {
        "address_objects": range(1, 41),
        "houses": range(38, 71),
        "apartments": range(68, 91),
        "rooms": range(88, 101),
        "adm_hierarchy": range(1, 104),
    }

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def rarely(self, default, *alternatives):
        return self.pick(*alternatives) if self.random.random() < 0.15 else default

    def type_row(self, table):
        return make_row(
            table,
            id_=self.pick(1, 2, 3),
            isactive=self.rarely(True, False),
            name=self.pick("Дом", "Дом жилой", "Улица-посёлок", "Проспект"),
            shortname=self.rarely(self.pick("ул", "г"), None, "пр-кт"),
            level=self.pick(1, 5, 8),
            code="Index",
        )

    def path_to(self, objectid):
        parent = objectid // 3
        return [*self.path_to(parent), objectid] if parent else [objectid]

    def version_row(self, table):
        objectid = self.pick(*self.OBJECTIDS[table])
        id_ = self.rarely(3 * objectid + self.pick(0, 1, 2), 200, 201)
        path = self.path_to(objectid)
        malformed_paths = (
            None,
            [],
            path[:-1],
            path[::-1],
            [*path, None],
            [999, *path],
            path * 9,
        )
        number = self.pick(*PREMISES_NUMBERS)
        return make_row(
            table,
            id_=self.rarely(id_, None, id_) if table == "adm_hierarchy" else id_,
            objectid=objectid,
            changeid=self.pick(1, 2),
            previd=self.pick(None, 0, id_ - 1, id_ - 1, id_ - 2, id_ + 1),
            nextid=self.pick(None, 0, id_ + 1),
            updatedate=self.pick(*SAMPLE_DATES[-2:]),
            startdate=self.pick(*SAMPLE_DATES),
            enddate=self.pick(
                OPEN_END_DATE, OPEN_END_DATE, OPEN_END_DATE, *SAMPLE_DATES[1:]
            ),
            isactive=self.rarely(True, False),
            isactual=self.rarely(True, False),
            objectguid=self.rarely(
                f"guid-{objectid}", "", "guid-1", f"GUID-{objectid + 1}"
            ),
            name=self.pick(PLACE_NAMES[objectid % 7], self.pick(*PLACE_NAMES)),
            typename=self.rarely(self.pick("ул", "г"), "Ул"),
            level=self.rarely(
                self.pick("1", "5", "8"), "08", " +8 ", "8а", "", "\t8", "2", "7"
            ),
            housenum=self.rarely(number, None),
            addnum1=self.rarely(None, "2"),
            number=number,
            housetype=self.rarely(self.pick(1, 2), None, 9),
            aparttype=self.pick(1, 2, 3),
            roomtype=self.pick(1, 2, 9),
            parentobjid=self.rarely(objectid // 3, None, 999, objectid, objectid + 1),
            regioncode=self.rarely(
                self.pick("7", "42"), "07", "042", "100", "101", "", "4x", None
            ),
            streetcode=self.rarely("0", None, "007"),
            path=self.rarely(path, *malformed_paths),
        )

    def rows(self, table, scale=1.0):
        if table in schema.DICTIONARY_TABLES:
            records = [self.type_row(table) for _ in range(int(24 * scale))]
        else:
            num_rows = int(3 * len(self.OBJECTIDS[table]) * scale)
            records = [self.version_row(table) for _ in range(num_rows)]
        return records + records[:3]

    def record(self, tag, values):
        corrupt_values = (
            None,
            "",
            " 1 ",
            "TRUE",
            "1.x",
            "2021-02-30",
            "9" * 20,
            "я" * 251,
            "1\n",
        )
        overrides = {
            self.pick(*values): self.pick(*corrupt_values),
            self.pick("source", "id_"): "1.20",
        }
        element = format_xml_element(tag, values | self.rarely({}, overrides))
        children = '<NOTE b="&lt;2" A="1"/>text<MARK/><ACT N="1"><DEEP N="2"/></ACT><NOTE A="1"/>'
        return self.rarely(
            element, f"{element[:-2]}>{children}</{tag}>", f"<{tag}/>{element}"
        )

    def dump_files(self):
        contents = {"full/version.txt": "2024", "full/7/AS_HOUSES_PARAMS_1.XML": "<A/>"}
        for table, (_, tag) in ROUTES.items():
            for folder, prefix in (("full/07", ""), ("delta 50%/_42", "r:")):
                records = [
                    self.record(prefix + tag, values)
                    for values in self.rows(table, 0.4)
                ]
                document = f'\ufeff<{prefix}ALL xmlns:r="urn:r">{"".join(records)}</{prefix}ALL>'
                contents[f"{folder}/{get_xml_file_name(table)}"] = document
            contents[f"full/{get_xml_file_name(table, 2)}"] = self.pick(
                document, document[:-9], "", "<A/>"
            )
        contents["full/AS_ROOMS_1/AS_HOUSES_1.XML"] = contents[
            "full/07/AS_HOUSES_1.XML"
        ]
        return [
            make_dump_file_row(path, content, self.moment())
            for path, content in contents.items()
        ]

    def moment(self):
        return BASE_TIMESTAMP + timedelta(minutes=30 * self.random.randrange(150))

    def request(self, request_id):
        def make_query_term():
            word = self.pick(*QUERY_WORDS)
            phrase = " ".join(self.random.sample(QUERY_WORDS, 2))
            return self.rarely("", "-") + self.rarely(
                word, f'"{phrase}"', f'"{phrase}', "or", "OR"
            )

        edge_case_texts = (
            None,
            "",
            "ул. на",
            "-7",
            '"зурмель ул увле"',
            "-1 or -2 -мира or 7",
            "--12",
        )
        text = " ".join(make_query_term() for _ in range(self.pick(1, 2, 3, 4)))
        received_at = self.moment()
        return {
            "request_id": request_id,
            "request_text": self.rarely(text, *edge_case_texts),
            "regioncode": self.pick(None, "7", "07", "42", "99", "x"),
            "requested_at": self.rarely(
                received_at - timedelta(minutes=self.pick(0, 60, 90)), None
            ),
            "received_at": received_at,
            "chosen_objectid": self.rarely(self.random.randrange(1, 110), None),
        }

    def municipal_tables(self):
        """Generate the municipal hierarchy, mixing municipal units (IDs from 501) with places."""

        def add_units_to_path(row):
            pairs = [
                (id_, id_ and id_ + self.pick(500, 501)) for id_ in row["path"] or []
            ]
            return row | {
                "path": row["path"] and [id_ for pair in pairs for id_ in pair]
            }

        def to_municipal_unit(place):
            objectid = place["objectid"] + self.rarely(500, 0)
            level = self.pick("3", "3", "4", "03", " 4", "4а")
            return place | {"objectid": objectid, "level": level}

        units = list(map(to_municipal_unit, self.rows("address_objects")))
        hierarchy_rows = list(map(add_units_to_path, self.rows("adm_hierarchy", 0.7)))
        types = [row | {"level": self.pick(3, 4)} for row in self.rows("object_types")]
        return {
            "municipal_objects": units,
            "mun_hierarchy": hierarchy_rows,
            "municipal_types": types,
        }

    def tables(self):
        stop_words = [
            {
                "line": line,
                "list_name": self.pick("base", "address"),
                "line_no": line_no,
            }
            for line_no, line in enumerate(STOP_WORD_LINES)
        ]
        return {table: self.rows(table) for table in schema.REGISTER_TABLES} | {
            "dump_files": self.dump_files(),
            "address_requests": [self.request(request_id) for request_id in range(400)],
            "stop_words": stop_words,
            **self.municipal_tables(),
        }
