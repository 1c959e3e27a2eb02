"""A small dataset in which nearly every row is awkward. All of it is made up for the tests.

Values are drawn from short lists of edge cases, so that they meet in many combinations, and a third of the
writes, records and requests share one key, query or place.
"""

import math
import random
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from termloom.functions.text import DEFAULT_LANGUAGES, DEFAULT_STOP_WORDS
from termloom.sources.dataset import SCHEMAS

INT_MAX = 2**31 - 1
LONG_WORD = "donaudampfschifffahrtsgesellschaft"

COMMON_WORDS = (
    "velmar Velmar velmar torvin TORVIN torvin kelsut drumal thing erin the of".split()
)
RARE_WORDS = f"""velmars velmaring velmared velmar_2 velmer velm kels kelsa osprin farnok staff lu dé ties tie sing
    sings running haus hausen zeitungen zeit rapidement rapid canción can café café Straße ВИГЫК 搚懯 搚懯之山 懯
    𝔞𝔟𝔠s 𝔞𝔟𝔠 𝔞𝔟s x ab ba 42 ½ {LONG_WORD} {LONG_WORD[:25]} {LONG_WORD[:23]}""".split()
TYPOS = [
    LONG_WORD[1:],
    f"x{LONG_WORD[:10]}{LONG_WORD[11:]}",
    LONG_WORD[:24],
    LONG_WORD[1:27],
    "vlemar",
    "zz",
    "qqqqqq",
]
HAN_QUERIES = [
    None,
    "。",
    "懯",
    "搚懯",
    "懯之山",
    "搚懯之山",
    "之山懯",
    "山 搚",
    "velmar搚懯",
]
SEPARATORS = [" "] * 8 + [
    ", ",
    "-",
    ".\n",
    "\t",
    "\r\n",
    " ",
    " <b>",
    " 🌿 ",
    "  ",
    "\x0b",
    "'s ",
    " $1\\ ",
]
NAMES = "Smith Smyth Schmidt Philip Filip Knight Night Velmar Felmer Müller h Thomas Tomas the".split()
LANGUAGES = [
    None,
    "",
    "english",
    " EN ",
    "French",
    "de",
    "es",
    "zh",
    "chinese",
    "russian",
    "elvish",
]
TAGS = [
    "brenna",
    " Brenna ",
    "SULTO",
    "old",
    "old moril",
    "",
    " ",
    "érable",
    "a|b",
    "\tbrenna",
]
NUMBERS = """2015 2020 1999 0.5 -7 +15 5. .5 1e3 1E-2 12.8 007 1e999 -1e999 1e39 1d 0x1F 1,200 NaN nan inf -Infinity
    +inf -nan . 99999999999999999999 -99999999999999999999 9223372036854775807 ١٢""".split() + [
    "",
    " 42",
    "2020\n",
]
INVALID_POINTS = [
    None,
    "",
    ",",
    "1,2,3",
    "NaN,NaN",
    "181,0",
    "0,90.5",
    "12.5",
    "1d,2",
    "\t1,2",
    "1,2\n",
    "1e999,0",
]
EDGE_CASE_POINTS = [
    "0,0",
    "0,90",
    "180,-16.5",
    "-180,-16.5",
    " 21.5 , 38.25 ",
    "2.15e1,+38.3",
    "5.,.5",
    "-158.5,-38.25",
]
BASE_COORDINATES = [
    (21.5, 38.25),
    (21.5, 38.25),
    (179.99, -16.5),
    (-179.99, -16.5),
    (60.0, 89.97),
    (0.0, 0.0),
]
KEY_PREFIXES = [
    "post:",
    "post:",
    "post:",
    "post:draft:",
    "offer:",
    "venue:",
    "poster:",
    "Post:",
    "post_",
    "it's\\",
]
OFFSETS = [None, None, None, 0, 1, 3, 5000, -1, INT_MAX]
PAGE_SIZES = [None, None, None, 0, 1, 3, 25, -5, INT_MAX]


class _DataGenerator(random.Random):
    def maybe(self, value, null_rate=0.15):
        return None if self.random() < null_rate else value

    def hot(self, hot_value, other_value):
        return hot_value if self.random() < 1 / 3 else other_value

    def some(self, values, max_size=3):
        return self.choices(values, k=self.randint(0, max_size))

    def time(self):
        return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
            minutes=self.randrange(31 * 24 * 60)
        )

    def text(self, max_words, words=COMMON_WORDS * 4 + RARE_WORDS):
        return self.maybe(
            "".join(
                word + self.choice(SEPARATORS) for word in self.some(words, max_words)
            ),
            0.08,
        )

    def query(self):
        return self.text(3, COMMON_WORDS * 5 + RARE_WORDS + TYPOS + NAMES)

    def tags(self, separator):
        return self.maybe(separator.join(self.some(TAGS, 4)))

    def near(self):
        lon, lat = self.choice(BASE_COORDINATES)
        jitter = self.choice([0.00005, 0.02, 0.3, 3])
        jittered_lon = lon + self.uniform(-jitter, jitter)
        jittered_lat = lat + self.uniform(-jitter, jitter)
        return round((jittered_lon + 180) % 360 - 180, 6), round(
            min(jittered_lat, 89.999), 6
        )

    def point(self):
        random_point = (
            self.choice(INVALID_POINTS + EDGE_CASE_POINTS)
            if self.random() < 0.25
            else "{},{}".format(*self.near())
        )
        return self.hot("21.5,38.25", random_point)

    def city(self):
        names = [
            "Velmar",
            "VELMAR",
            "Velmars",
            "Upper Velmar",
            "velmar upper",
            "Torvin",
            "The",
            "",
            "Isle of Velmar",
        ]
        return {
            "city_name": self.maybe(self.choice(names), 0.25),
            "tags": self.tags(","),
            "population": self.choice(
                [None, None, -1, 0, 500, 1000, 1000, 25_000, 2**62, 2**62 + 1]
            ),
            "lon_lat": self.point(),
            "capital": self.choice([None, True, False]),
        }

    def field(self):
        name = self.choice(
            "title title body body Title status status year score price active lang location".split()
        )
        choices = {
            "status": [
                "live",
                "live",
                "expired",
                "expired",
                "Live",
                "expired ",
                "it's ${x}\\",
            ],
            "active": ["true", "t", "1", "True", "0", "", "yes"],
            "lang": LANGUAGES[1:],
            "location": [self.point() or ""],
        }
        if name.lower() in ("title", "body"):
            return name, self.text(8) or ""
        return name, self.choice(choices.get(name, NUMBERS))

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 5)
        self.shuffle(rows)
        return rows


def _make_articles(gen: _DataGenerator) -> list[dict]:
    rows = [
        {
            "doc_key": gen.choice(
                ["article:", "Article:", "é:", "𝔞:", "Ｗ:", "it's ${a}\\:"]
            )
            + str(i),
            "publisher": gen.hot("big", gen.choice([None, "", "Big", "small"])),
            "title": gen.text(4),
            "body": gen.text(gen.choice([6, 25, 120])),
            "author": gen.text(2, NAMES),
            "tags": gen.tags(","),
            "sections": gen.tags("|"),
            "lang": gen.choice(LANGUAGES),
            "pub_year": gen.choice(
                [None, 0, 1999, 2000, 2015, 2020, 2020, 2025, 9999, -INT_MAX]
            ),
            "rating": gen.choice(
                [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 2.5, 4.5, 5.0]
            ),
            "doc_rank": gen.choice(
                [None, math.nan, math.inf, -1.0, 0.0, 0.25, 0.5, 1.0, 7.0]
            ),
            "payload": gen.maybe(gen.randbytes(gen.choice([0, 7, 8, 8, 8, 21]))),
        }
        for i in range(90)
    ]
    duplicates = [{**rows[i % 3], "doc_key": f"reprint:{i}"} for i in range(12)]
    return [*rows, *duplicates, {"doc_key": "article:blank", "publisher": "silent"}]


def _make_saved_search(gen: _DataGenerator, row_index: int, keys: list[str]) -> dict:
    bounds = [None, None, -math.inf, math.inf, 0.0, 2.5, 4.5, 2000.0, 2020.0]

    def make_filter():
        low = gen.choice(bounds + [math.nan])
        high = gen.choice(bounds + [None] * 4)
        name = gen.choice(["pub_year"] * 5 + ["rating"] * 5 + ["Rating", None])
        return gen.maybe(
            {
                "field_name": name,
                "min_value": low,
                "max_value": high,
                "is_exclusive": make_flag(),
            },
            0.05,
        )

    def make_flag():
        return gen.choice([None, True, False])

    return {
        "search_id": row_index - 5,
        "query_text": (
            gen.query()
            if row_index
            else " ".join(f"w{n}" for n in range(70)) + " velmar"
        ),
        "exclude_text": gen.maybe(gen.text(2), 0.7),
        "any_tags": gen.maybe(gen.some([*TAGS, None, "brenna,old"]), 0.6),
        "filters": gen.maybe([make_filter() for _ in range(gen.randint(0, 3))], 0.5),
        "in_keys": gen.maybe(
            gen.some([*keys, None, "unknown"], gen.choice([1, 80])), 0.7
        ),
        "in_fields": gen.maybe(
            gen.some(["title", "body", "body", "Title", None], 2), 0.5
        ),
        "return_fields": gen.maybe(
            gen.some(["title", "author", "lang", "rating", None])
        ),
        "slop": gen.maybe(gen.choice([0, 1, 2, 5, -1, INT_MAX]), 0.5),
        "lang": gen.choice(LANGUAGES),
        "flags": gen.maybe(gen.some(["VERBATIM", "NOSTOPWORDS", "verbatim", None], 2)),
        "expander": gen.choice([None] * 6 + ["synonyms"] * 3 + ["thesaurus"]),
        "scorer": gen.choice(
            [None] * 4 + ["tfidf", "bm25", "bm25", "hamming", "hamming", "dice"]
        ),
        "payload": gen.maybe(gen.randbytes(gen.choice([0, 7, 8, 8, 21]))),
        "sort_field": gen.maybe(
            gen.choice(["pub_year", "rating", "title", "publisher"] * 2 + ["body", ""]),
            0.4,
        ),
        "sort_desc": make_flag(),
        "page_offset": gen.choice(OFFSETS),
        "page_size": gen.choice(PAGE_SIZES),
    }


def _make_request(gen: _DataGenerator, request_id: int) -> dict:
    lon, lat = gen.hot((21.5, 38.25), gen.near())
    geo = {
        "lon": gen.choice([lon] * 20 + [None, math.nan, 181.0]),
        "lat": lat,
        "radius": gen.choice(
            [
                0.0,
                1e-7,
                3.0,
                3.0,
                40.0,
                40.0,
                700.0,
                700.0,
                30_000.0,
                -1.0,
                math.nan,
                math.inf,
            ]
        ),
        "unit": gen.choice([None, "", "m", "km", "km", "km", "mi", "ft", "KM"]),
    }
    return {
        "request_id": request_id,
        "index_name": gen.choice(["articles", "cities"] * 6 + [None, "", "Articles"]),
        "query_text": gen.hot(
            gen.choice(["velmar torvin", "Torvin, velmar velmar"]), gen.query()
        ),
        "geo": gen.maybe(geo, 0.05),
        "min_population": gen.choice([None, None, None, -1, 1000, 1001, 2**62 + 1]),
        "page_offset": gen.choice(OFFSETS),
        "page_size": gen.choice(PAGE_SIZES),
        "requested_at": gen.maybe(gen.time()),
        "received_at": gen.time(),
    }


def _make_compound_request(gen: _DataGenerator, request_id: int) -> dict:
    def make_condition():
        kind = gen.choice(["words", "phrase", "prefix"] * 5 + ["Words", None])
        prefix = gen.choice(
            ["Vel", "velmar", "th", "the", "kels", "", " vel", "搚", "vel*", None]
        )
        operand = prefix if kind == "prefix" else gen.query()
        clause_no = gen.choice([None, 0, 1, 1])
        negated = gen.choice([None, False, True])
        return gen.maybe(
            {
                "clause_no": clause_no,
                "kind": kind,
                "operand": operand,
                "negated": negated,
            },
            0.03,
        )

    conditions = gen.maybe([make_condition() for _ in range(gen.randint(0, 4))], 0.05)
    return {
        **_make_request(gen, request_id),
        "query_text": gen.city()["city_name"],
        "conditions": conditions,
    }


def _make_styled_search(gen: _DataGenerator, search_id: int) -> dict:
    def make_field_names():
        return gen.maybe(gen.some(["title", "body", "body", "author", None], 2))

    markers = [None, "", "[", "$1\\", " velmar ", "s", "\n"]
    counts = [None, -1, 0, 1, 2, 5, INT_MAX]
    highlight = {
        "field_names": make_field_names(),
        "open_tag": gen.choice(markers),
        "close_tag": gen.choice(markers),
    }
    sizes = {"max_fragments": gen.choice(counts), "context_words": gen.choice(counts)}
    summarize = {
        "field_names": make_field_names(),
        **sizes,
        "separator": gen.choice(markers),
    }
    styles = {"highlight": gen.maybe(highlight), "summarize": gen.maybe(summarize)}
    return {
        "search_id": search_id,
        "query_text": gen.hot("velmar", gen.query()),
        **styles,
    }


def _make_write(gen: _DataGenerator, seq: int, keys: list[str]) -> dict:
    fields = [gen.field() for _ in range(gen.randint(0, 4))]
    pairs = [
        gen.maybe(
            {"field_name": gen.maybe(name, 0.05), "field_value": gen.maybe(value, 0.1)},
            0.05,
        )
        for name, value in fields
    ]
    return {
        "seq": seq,
        "doc_key": gen.hot("post:frontpage", gen.choice([*keys, None, "", " "])),
        "op": gen.choice(
            ["put"] * 12 + ["add", "add", "delete", "delete", "PUT", None]
        ),
        "override": gen.choice([None, False, False, False, True]),
        "pairs": gen.maybe(pairs, 0.08),
        "written_at": gen.maybe(gen.time()),
        "received_at": gen.time(),
    }


def _make_index_specs() -> list[dict]:
    def field(name, field_type, **options):
        return {"field_name": name, "field_type": field_type, **options}

    title = field("title", "TEXT", weight=2.0)
    body = field("body", "TEXT", weight=math.nan)
    numeric = [
        field("year", "NUMERIC", no_index=True),
        field("year", "NUMERIC"),
        field("price", "NUMERIC"),
    ]
    others = [
        field("location", "GEO", sortable=True),
        field("year", "GEO"),
        field("title", "TAG", tag_separator="||"),
    ]
    invalid = [
        None,
        field(None, "TEXT"),
        field("body", "VECTOR"),
        field("body", None),
        field("body", "text"),
    ]
    return [
        {
            "index_name": "posts",
            "prefixes": ["post:", "post", None],
            "schema_fields": [title, body, *numeric],
        },
        {
            "index_name": "all",
            "lang_field": "lang",
            "score_field": "score",
            "schema_fields": [title, title, *others],
        },
        {
            "index_name": "All",
            "prefixes": [],
            "default_lang": " DE ",
            "default_score": 0.25,
            "lang_field": "lang",
        },
        {
            "index_name": "a/b %2F..*",
            "prefixes": ["it's\\", "post_", "offer%"],
            "schema_fields": [body, *numeric],
        },
        {
            "index_name": "..",
            "prefixes": [None],
            "default_score": math.nan,
            "schema_fields": [title, *numeric],
        },
        {
            "index_name": "live",
            "filter_field": "status",
            "filter_value": "live",
            "schema_fields": [title, *invalid],
        },
        {
            "index_name": "quoted",
            "filter_field": "status",
            "filter_value": "it's ${x}\\",
            "default_score": 7.0,
        },
        {"index_name": "valueless", "filter_field": "status", "schema_fields": [title]},
        {
            "index_name": "front",
            "filter_field": "__key",
            "filter_value": "post:frontpage",
            "default_lang": "elvish",
        },
        {
            "index_name": "_cases",
            "default_score": -1.0,
            "custom_stop_words": ["VELMAR", None, "dé"],
            "schema_fields": [
                field("title", "TEXT", no_index=True),
                field("Title", "TEXT"),
                title,
            ],
        },
        {"index_name": "drafts", "prefixes": ["post:draft:"], "schema_fields": [title]},
        {
            "index_name": "expired",
            "filter_field": "status",
            "filter_value": "expired",
            "schema_fields": [title],
        },
        {"index_name": "", "prefixes": ["offer:"], "schema_fields": numeric},
        {
            "index_name": "no stops",
            "custom_stop_words": [None],
            "schema_fields": [body],
        },
    ]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table except the static lookup tables, keyed by table name."""
    gen = _DataGenerator(seed)
    articles = _make_articles(gen)
    article_keys = [row["doc_key"] for row in articles]
    stored_keys = [
        "post:frontpage",
        "",
        *(gen.choice(KEY_PREFIXES) + str(i) for i in range(70)),
    ]
    stored_fields = {
        (key, name): value
        for key in stored_keys
        for name, value in (gen.field() for _ in range(7))
    }
    written_keys = stored_keys[:45] + [f"post:new{i}" for i in range(10)]
    writes = [_make_write(gen, 3 * i - 100, written_keys) for i in range(240)]
    stored_fields["post:touched", "title"] = "Written to, but not changed"
    writes.append(
        {
            "seq": 1000,
            "doc_key": "post:touched",
            "op": "put",
            "pairs": [],
            "received_at": gen.time(),
        }
    )
    city_keys = [f"city:{i}" for i in range(150)] + ["City:1", "town:1"]
    cycle = ["zz", *(f"link{i}" for i in range(9)), "osprin", "zz"]
    terms = [
        None,
        "VELMAR",
        "velmar",
        "kelsut",
        "Thing",
        "café",
        "x",
        "the",
        " torvin",
        "velmar torvin",
        "farnok",
    ]
    synonym_pairs = [
        *zip(cycle, cycle[1:]),
        *((gen.choice(terms), gen.choice(terms)) for _ in range(18)),
    ]

    def make_city_record(row_index):
        city = gen.choice([gen.city(), gen.city(), gen.city(), {}])
        return {
            "record_id": row_index - 50,
            "doc_key": gen.hot(
                "city:1",
                gen.choice([*city_keys[110:], "city:new", "city:newer", None, ""]),
            ),
            "city": gen.maybe(
                {**city, "aliases": ["x", None], "memo": "not stored"}, 0.05
            ),
            "received_at": gen.time(),
        }

    def make_judgment(judgment_id):
        return {
            "judgment_id": judgment_id,
            "search_id": gen.hot(3, gen.randrange(-5, 125)),
            "doc_key": gen.choice([*article_keys, "gone"]),
            "grade": gen.choice([0, 0, 1, 2, 3, None, 4, -1]),
            "judged_at": gen.time(),
        }

    def make_document(doc_id):
        lang = gen.choice(["en", " EN ,fr", "fr", None])
        n_chars = gen.choice([None, 499, 500, 900, 5000, 5001])
        return {
            "doc_id": doc_id,
            "text": gen.text(60),
            "lang": lang,
            "n_chars": n_chars,
        }

    return {
        "articles": articles,
        "cities": [
            {"doc_key": "city:empty"},
            *({"doc_key": key, **gen.city()} for key in city_keys),
        ],
        "documents": [make_document(i) for i in range(90)],
        "city_records": gen.with_repeats([make_city_record(i) for i in range(120)]),
        "hash_fields": [
            {"doc_key": k, "field_name": n, "field_value": v}
            for (k, n), v in stored_fields.items()
        ],
        "doc_writes": gen.with_repeats(writes),
        "search_requests": gen.with_repeats(
            [_make_request(gen, i) for i in range(260)]
        ),
        "saved_searches": [
            _make_saved_search(gen, i, article_keys) for i in range(120)
        ],
        "judgments": [make_judgment(i) for i in range(600)],
        "index_specs": _make_index_specs(),
        "synonyms": gen.with_repeats(
            [
                {"term": term, "expansion": expansion}
                for term, expansion in synonym_pairs
            ]
        ),
        "compound_requests": gen.with_repeats(
            [_make_compound_request(gen, i) for i in range(300)]
        ),
        "styled_searches": [_make_styled_search(gen, i) for i in range(80)],
        "chinese_searches": [
            {"search_id": n, "query_text": text} for n, text in enumerate(HAN_QUERIES)
        ],
    }


def write_tables(data_dir: Path, rows: Mapping[str, list[dict]]) -> str:
    """Write every table as Parquet. Omitted tables are empty, except stop words and stem rules, which use defaults."""
    defaults = {
        "stop_words": [{"word": word} for word in DEFAULT_STOP_WORDS],
        "stem_rules": [
            {"lang": x.name, "iso_code": x.code, "suffixes": x.suffixes}
            for x in DEFAULT_LANGUAGES
        ],
    }
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            {**defaults, **rows}.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
