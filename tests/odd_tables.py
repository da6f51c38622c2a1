"""Small test tables of edge-case values. All data is synthetic and intentionally malformed."""

import datetime
import random

import pyarrow.parquet as pq

from platewise.sources import schemas
from tests.support import to_arrow_table, utc_datetime

SCHEMAS = {
    "businesses": schemas.BUSINESSES_SCHEMA,
    "reviewers": schemas.USERS_SCHEMA,
    "reviews": schemas.REVIEWS_SCHEMA,
    "review_records": schemas.REVIEW_RECORDS_SCHEMA,
    "basket_lines": schemas.BASKET_LINES_SCHEMA,
    "bundles": schemas.BUNDLES_SCHEMA,
    "curated_phrases": schemas.CURATED_PHRASES_SCHEMA,
}

NAMES = [
    "Zoë's Café #2",
    "Zos Caf 2",
    "竹云",
    None,
    ' "Quoted", Ltd\\',
    "NaN",
    "#1 Wok",
    "wok",
    "Two\r\nLines",
    "Grill",
]
CITIES = ["Toronto"] * 6 + [
    "East Toronto",
    "Toronto ",
    "toronto",
    None,
    "Lévé/sur=Mer%",
    "007",
    "7",
    "x" * 300,
]
CATEGORIES = ["Restaurants"] * 6 + ["Food;Pop-Up Restaurants", "restaurants", None]
STARS = [
    *"1223344455555" * 3,
    "4.0",
    " 4",
    "5 ",
    "3.5",
    "+3",
    "4e0",
    ".5",
    "0",
    "-1",
    "8",
    "8.0",
    "9",
]
BAD_NUMBERS = [
    "NaN",
    " nan ",
    "Infinity",
    "-inf",
    "1e999",
    "4d",
    "0x4",
    "five",
    " ",
    None,
]
VOTES = [
    *"0012" * 15,
    " 3 ",
    "+1",
    "-1",
    "1.0",
    "2147483648",
    "NaN",
    " then we left",
    None,
]
DATE_STRINGS = [
    "2016-02-29",
    "2013-02-30",
    "2016-2-3",
    " 2016-02-03",
    "2016-02-03 10:00",
    "0987-06-05",
    "unknown",
    None,
]
SENTENCES = [
    "Well worth the wait!",
    "Not worth the money...",
    "It is not good, don't go",
    "bathe red foxes",
    "the red fox",
    "la la la la la",
    "ÇA VA, crème brûlée 🍜 10/10",
    'a "so-called" back\\slash\\',
    "no\xa0break  double\tspace\r\nline\rend\n",
    "form\x0cfeed\x0btab under_score",
]
CSV_HEADER = "review_id,user_id,business_id,stars,date,text,useful,funny,cool"
CSV_RECORDS = [
    CSV_HEADER,
    'r1,u1,b1,4,2016-01-06,"a, ""quoted""\r\ntext",0,0,0',
    '"r2",,"", 3.5 ,2016-02-30,back\\slash,"1",x,-1',
    'r3,u1,b1,8,2016-01-06,"""",0,0,0',
    'r4,u1,b1,NaN,2016-01-06,fine,0,"",0',
    "r5,u1,b1,4,2016-01-06,cut short",
    "r6,u1,b1,4,2016-01-06,one,too,many,0,0",
    'r7,u1,b1,4,2016-01-06,stray"quote,0,0,0',
    'r8,u1,b1,4,2016-01-06,"never closed,0,0,0',
    'r9,u1,b1,4,2016-01-06,"closed"early,0,0,0',
    "r10,u1,b1,4,2016-01-06,bare\nbreak,0,0,0",
    "r11,u1,b1,4,2016-01-06,trailing,0,0,0\n",
    'r12,u1,b1,4,2016-01-06,nine then junk,0,0,0,"',
    'r13,u1,b1,5,2016-01-06,"' + 'long ""text"", ' * 20_000 + '",0,0,0',
    ",,,,,,,,",
    "",
]
PLACES = [
    "A",
    "A",
    "A",
    "B",
    "B",
    "C",
    "D",
    "a",
    "Café Ünï",
    "two words",
    "back\\slash",
    "E",
    "F",
    "",
    " ",
]
PHRASES = [
    "the red fox",
    "red foxes the",
    "la la la",
    "worth the wait",
    "la la la",
    "never in here",
    "a_la la",
    "good",
]


def write_tables(output_dir, tables):
    """Write each table as Parquet. Tables missing from ``tables`` are written with no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed=7):
    """Generate rows for every table, skewed towards one restaurant, one user and duplicates of one review."""
    rng = random.Random(seed)
    pick = rng.choice
    business_ids = [f"{pick('-_Bbé')}{i}" for i in range(30)]
    user_ids = [f"{pick('-_Uu🍜')}{i}" for i in range(40)]
    businesses = [
        (
            business_id,
            NAMES[i % len(NAMES)],
            None,
            "1 Main St",
            CITIES[i % len(CITIES)],
            "ON",
            None,
        )
        + (pick(STARS), pick(BAD_NUMBERS), pick(VOTES), CATEGORIES[i % len(CATEGORIES)])
        for i, business_id in enumerate(business_ids)
    ]
    users = [
        (user_id, pick(NAMES), pick(VOTES), pick(DATE_STRINGS), pick(VOTES), "None")
        for user_id in user_ids
    ]

    def generate_review(index):
        posted_at = utc_datetime(
            pick([2016, 2017, 2019]), pick([1, 7]), 1
        ) + datetime.timedelta(hours=rng.randint(-3, 3))
        return (
            f"r{index}",
            pick([user_ids[0]] * 15 + user_ids[:-2] + ["stranger", None]),
            pick([business_ids[0]] * 15 + business_ids[:-2] + ["nowhere", None]),
            pick(STARS * 2 + BAD_NUMBERS),
            pick(
                [" ".join(rng.choices(SENTENCES, k=rng.randint(1, 8)))] * 12
                + [None, "  ", "123!"]
            ),
            *rng.choices(VOTES, k=3),
            pick([posted_at] * 9 + [None]),
            posted_at + datetime.timedelta(days=pick([0, 0, 0, 800])),
        )

    reviews = [generate_review(i) for i in range(500)]
    reviews += rng.choices(reviews, k=30) + reviews[:1] * 200
    rng.shuffle(reviews)
    line_templates = ["{}", '"{}"', "[{}]", '"[{}]"']
    separators = [",", ", ", " ,  "]
    lines = [
        pick(line_templates).format(
            pick(separators).join(rng.choices(PLACES, k=rng.randint(0, 6)))
        )
        for _ in range(150)
    ]
    bundles = [
        rng.choices([*PLACES, " A", None, "unknown"], k=rng.randint(0, 3))
        for _ in range(60)
    ] + [None, [None]]
    return {
        "businesses": businesses,
        "reviewers": users,
        "reviews": reviews,
        "review_records": [
            (i, "reviews-0.csv", record) for i, record in enumerate(CSV_RECORDS * 2)
        ],
        "basket_lines": [
            (3 * i, f"baskets-{i % 4}.csv", line) for i, line in enumerate(lines)
        ],
        "bundles": list(enumerate(bundles)),
        "curated_phrases": list(enumerate(PHRASES))[::-1],
    }
