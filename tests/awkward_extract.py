"""A small extract in which nearly every row is an edge case, such as a tie, duplicate or null.

All names, contact details and malformed lines are synthetic test data.
"""

import json
import random

from tests.support import parse_datetime
from tierline.jobs.domains import FEEDS
from tierline.settings import Settings

CUSTOMER_IDS = (
    ["C1"] * 6
    + [f"C{n}" for n in range(2, 16)]
    + ["c1", "C1 ", "", "UNKNOWN", "Ç", None]
)
PRODUCT_IDS = (
    ["P1"] * 4
    + [f"P{n}" for n in range(2, 14)]
    + ["p1", "", "UNKNOWN", "😀", "～", None]
)
INTEGERS = ["1", "2", "3", " 3 ", "+3", "007", "40", "2147483647"] * 2 + [
    *(
        "0",
        "-0",
        "-1",
        "2147483648",
        "2.5",
        "3.0",
        "\t3",
        "3\n",
        "٣",
        "a dozen",
        "",
        None,
    ),
]
NUMBERS = [
    "10",
    "10.0",
    "1e1",
    "12.5",
    " 12.50 ",
    "99.75",
    ".5",
    "7.",
    "+1.25e+02",
] * 2 + [
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "0",
        "-0.0",
        "-3",
        "inf",
        "nan",
        "1d",
        "12,5",
        "",
        None,
    ),
]
DATES = [
    *(
        "2025-03-09",
        "2025-03-09T23:59:59Z",
        " 2025-03-10 ",
        "2025-06-30",
        "2025-07-01 junk",
    ),
    *(
        "2025-10-01",
        "2025-11-02",
        "2025-12-03",
        "2025-12-04",
        "2025-12-31",
        "2024-12-31",
    ),
    *(
        "1899-12-31",
        "1900-01-01",
        "2052-02-29",
        "2025-02-30",
        "2025-3-9",
        "2025",
        "",
        None,
    ),
]
TIMESTAMPS = [
    *(
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:00.0000009Z",
        "2025-03-09T08:00:00+05:30",
    ),
    *("2025-03-09T02:31:00", "2025-03-09T02:32:00", "2025-03-09T02:59:59.999999"),
    *(
        "2025-03-09T03:00:00",
        "2025-03-09T03:10:00",
        "2025-03-09",
        " 2025-03-10 ",
        "2024-02-29",
    ),
    *("2025-11-02T01:30:00", "2025-11-02T01:30:00-04:00", "2025-11-02T01:30:00-05:00"),
    *(
        "2025-03-31T23:59:59.999999",
        "2025-04-01",
        "2025-06-30T20:00:00-04:00",
        "2026-01-01",
    ),
    *("1969-12-31T23:30:00", "1970-01-01T00:30:00", "2025-12-31T23:59:59"),
    *(
        "2025-03-09T24:00:00",
        "2025-03-09T02:30",
        "2025-03-09Z",
        "2025-13-01",
        "n/a",
        "",
        None,
    ),
]
SENT_TIMESTAMPS = [
    *(
        "2024-12-31",
        "2025-03-09",
        "2025-03-09T02:30",
        "2025-03-09T02:40",
        "2025-03-09T02:50",
    ),
    *(
        "2025-03-09T03:10:00.000001",
        "2025-06-30T23:59:59",
        "2025-07-01",
        "2025-11-02T01:30",
    ),
]
INGESTION_TIMESTAMPS = [
    *(
        "2025-03-09T02:30",
        "2025-03-09T02:45",
        "2025-03-10",
        "2025-06-30T23:59:59.999999",
    ),
    *("2025-07-01", "2025-10-01", "2025-11-02T01:30"),
]
VALUES_BY_COLUMN = {
    "order_id": ["O1"] * 40
    + [f"O{n}" for n in range(2, 120)]
    + ["o1", "O1 ", "", None, None],
    "customer_id": CUSTOMER_IDS,
    "product_id": PRODUCT_IDS,
    "sku": PRODUCT_IDS,
    "order_date": DATES,
    "quantity": INTEGERS,
    "amount": NUMBERS,
    "status": ["completed"] * 6
    + ["pending", "cancelled", "refunded", "Completed", "", None],
    "shipping_region": ["EMEA-N", "EMEA-N", "emea-n", None],
    "first_name": ["Ana", "ana", "😀", "～", None],
    "last_name": ["Oru", "", None],
    "email": ["none@mail.example"] * 3
    + [" None@Mail.example ", "no address", "", None],
    "phone": ["0000 0000", "0000 0000", "12", "", None],
    "address_line1": ["1 Yard"] * 5 + ["1 Yard\nback door", None],
    "city": ["Zür"] * 8 + ["Zür"],
    "state_province": [None] * 8 + [""],
    "postal_code": ["0123"] * 8 + ["123"],
    "country": ["Oltavia"] * 6 + ["oltavia", None],
    "region": ["EMEA"] * 8 + ["AMER", "emea", "EMEA ", None],
    "updated_at": TIMESTAMPS,
    "credit_score": ["300", "649", "650", " 650", "850", "851", "-1", "no file", None],
    "abc_class": ["A", "B", "B", "C", "C", "a", "", None],
    "product_name": ["Lamp", "lamp", "   ", None],
    "category": ["Home", "HOME", None],
    "subcategory": ["Light", "", None],
    "reference_price": NUMBERS,
    "warehouse_id": ["WH-1"] * 4 + ["wh-1", "", None],
    "quantity_on_hand": ["0"] * 12 + INTEGERS,
}
PHONES = [
    *(
        "+214 555 0100",
        " +214-555-0101 ext. 7",
        "00214 555 0102",
        "0555 0103",
        "555 0104 x9",
    ),
    *("+0214 555 0105", "000214 555 0106", "+214 555", "+214 555 0107 12345 678"),
    *("\t+214 555 0108", "call 555 0109", "(+214) 555 0110", "٠555 0111", "+", "00"),
]
DEEPLY_NESTED_JSON = '[ {"é],":' * 100 + "1.0" + "}]" * 100
EDGE_CASE_LINES = [
    *(
        "",
        "   ",
        "\t",
        "transfer broke off",
        "{",
        '{"order_id":"O1"',
        "null",
        "7",
        '"text"',
        "{}",
    ),
    *(
        '[{"order_id":"O1"}]',
        '{"order_id":"O1"} tail',
        '{"a":1}{"a":2}',
        '{"a":1},"b":2}',
        "{} {}",
    ),
    *(
        "{'order_id':'O1'}",
        "{\"a\":['x']}",
        '{"amount":NaN}',
        '{"quantity":01}',
        '{"a":1,}',
    ),
    *(
        '{"status":"tab\there"}',
        r'{"status":"\x"}',
        '{"a":[1}}',
        '{"a":tru}',
        '{"amount":1.}',
    ),
    ' { "order_id" : "O900" , "quantity" : 2 , "amount" : 12.50 , "status" : "completed" } ',
    r'{"order_id":"O901","quantity":1,"quantity":4,"amount":1.0E+2,"status":"a\"b\\"}',
    '{"order_id":902,"customer_id":true,"product_id":[1, "]"],"status":{"a" : "}"},"amount":-0}',
    '{"Order_ID":"O903","_source_file":"forged","odd name":1,"":2,"line":3,"status":"null"}',
    '{"quantity":9223372036854775807,"plant":9223372036854775808,"amount":"3","amount":null}',
    '{"plant":"100","pallets":"2","newsletter":"true","tags":["a",1],"device":"{\\"kind\\":1}"}',
    '{"plant":1.0,"pallets":2,"newsletter":1,"tags":[],"device":{"kind":1.50},"coupon_code":1e3}',
    '{"plant":100,"pallets":2.5,"newsletter":false,"tags":[ "b" , "a\\n" ],"gift_note":"😀"}',
    '{"device":{"kind":"handheld","more":{"kind":"no"}},"tags":["a",null],"fax":null}',
    f'{{"order_id":"O904","quantity":1,"deep":{DEEPLY_NESTED_JSON},"amount":2.50}}',
    *(
        f'{{"status":{DEEPLY_NESTED_JSON} ,"device":{{"kind":{DEEPLY_NESTED_JSON}}}}}',
        f'{{"a":{DEEPLY_NESTED_JSON}}} tail',
    ),
    *(
        f'{{"a":{DEEPLY_NESTED_JSON}}},"b":2}}',
        f'{{"a":{DEEPLY_NESTED_JSON}}}{{"a":1}}',
        f'{{"a":[[\'x\']],"b":{DEEPLY_NESTED_JSON}}}',
    ),
    '{"order_id":"O905","ship-to":"dock","discount":1.5}',
    json.dumps({"address_line1": 'long "road", ' * 4000, "gift_note": "\\" * 9000}),
]
WIDE_LINE = json.dumps(
    {"discount": 1, **{f"junk {number}": number for number in range(600)}}
)
FILE_NAMES = [
    *("a.json", "b.json", "c", "deep/er/d.json", "day=1/e.json"),
    *("_f.json", "g h+%20:*[é].json", "i.json.gz"),
]
OTHER_FILES = [
    *(
        "loose.json",
        "system_drop/webshop/orders_trial/a.json",
        "customer_drop/stray.json",
    ),
    *("customer_drop/north/uploads/a.json", "customer_drop/North Ltd/a.json"),
]
EARLY_SUBMISSION = [
    '{"n":1,"big":9007199254740993,"price":1.50,"flag":true,"late":null,"box":{},"list":[]}',
    '{"items":[{"q":1},null,{"q":2,"Q":3}],"grid":[[1],[]],"note":{ "a" : [1.0] },"a/~.`":{"*":0}}',
    '{"n":"gone","n":2,"_written":5,"huge":1e999}',
]
LATE_SUBMISSION = [
    '{"n":1.5,"big":"x","price":"ask","flag":0,"late":[7],"box":{"w":2},"list":[{"":"é"}],"N":1}',
    '{"items":[{"q":0.5,"new":[true]}],"grid":[[2.5],3],"note":"plain"}',
]
SUBMISSIONS = [
    ("north/orders/a.json", "15", EARLY_SUBMISSION),
    ("north/orders/b c", "16", LATE_SUBMISSION),
    ("North/orders/a.json", "15", ['{"box":{},"items":[{"q":1},{}]}']),
    (
        "North/orders/b.json",
        "16",
        ['{"box":{"w":1},"items":[{"r":"added"}],"more":false}'],
    ),
    ("odd.json", "16", [*EDGE_CASE_LINES, WIDE_LINE]),
    ("south/only junk", "15", ["no object"]),
    ("west/empty", "15", []),
]


def generate_edge_case_tables(seed=7):
    """Generate the extract's tables as lists of row dictionaries, keyed by table name."""
    rng = random.Random(seed)

    def make_record(feed):
        return {name: rng.choice(VALUES_BY_COLUMN[name]) for name in feed.raw_columns}

    def with_lineage(row, **overrides):
        lineage = {
            "_source_file": f"file_{rng.randrange(4)}.json",
            "_source_file_modified_at": parse_datetime(rng.choice(SENT_TIMESTAMPS)),
            "_ingested_at": parse_datetime(rng.choice(INGESTION_TIMESTAMPS)),
        }
        return row | lineage | overrides

    tables = {}
    for feed in FEEDS:
        rows = [
            with_lineage(make_record(feed))
            for _ in range(500 if feed.entity == "orders" else 200)
        ]
        rare_key_rows = [
            with_lineage(make_record(feed) | {feed.keys[0]: f"R{rng.randrange(20)}"})
            for _ in range(20)
        ]
        tables[feed.name] = rows + rng.sample(rows, 30) + rare_key_rows
    crm = FEEDS[0]
    valid_fields = {"region": "AMER", "updated_at": "2025-01-01"}
    chained_ids = rng.sample(range(40), 40)
    tables[crm.name] += [
        *(with_lineage(make_record(crm) | {"phone": phone}) for phone in PHONES * 2),
        *(
            with_lineage(
                make_record(crm)
                | valid_fields
                | {"customer_id": f"L{n}", "email": f"{email_id}@mail.example"}
            )
            for position, n in enumerate(chained_ids)
            for email_id in (position, position + 1)
        ),
        with_lineage(
            make_record(crm)
            | valid_fields
            | {"customer_id": "C2", "updated_at": "1899-06-01"}
        ),
    ]

    files, lines = [], []

    def add_file(path, texts):
        files.append(
            {
                "file_id": len(files) * 3 - 5,
                "file_path": path,
                "modified_at": parse_datetime(
                    rng.choice([*SENT_TIMESTAMPS, "2026-01-20T01:02:03", "1969-07-20"])
                ),
                "arrived_at": parse_datetime(
                    rng.choice(["2026-01-02", "2026-01-16", "2026-01-30"])
                ),
            }
        )
        lines.extend(
            {"file_id": files[-1]["file_id"], "line_text": text} for text in texts
        )

    for feed in FEEDS:
        folder = Settings.load().delivery("", feed.source, feed.entity).folder
        contents = [
            [json.dumps(make_record(feed)) for _ in range(6)] for _ in FILE_NAMES
        ]
        contents[0] += EDGE_CASE_LINES
        contents[1] = contents[2][::-1]
        contents[3] = contents[2] + contents[2][:1]
        for name, texts in zip(FILE_NAMES, contents):
            add_file(folder + name, texts)
        add_file(folder + "empty.json", [])
        add_file(folder + "blank.json", ["", " "])
    add_file("staging/sap/orders/wide.json", [WIDE_LINE])
    for path in OTHER_FILES:
        add_file(path, EDGE_CASE_LINES)
    lines.append({"file_id": 99_999, "line_text": '{"order_id":"of no listed file"}'})
    line_ids = rng.sample(range(-500, 50_000), len(lines))

    cdc_events = [
        {
            "change_no": 2**33 + offset,
            "operation": rng.choice(
                ["insert", "update", "update", "delete", "DELETE", None]
            ),
            "changed_at": parse_datetime(rng.choice(SENT_TIMESTAMPS)),
            "captured_at": parse_datetime(rng.choice(INGESTION_TIMESTAMPS)),
            "purchase_order_id": rng.choice([0, *[rng.randrange(60)] * 2]),
            "quantity": rng.choice([None, -1, 2]),
            "unit_cost": rng.choice([None, float("nan"), 1.5]),
        }
        for offset in rng.sample(range(1000), 300)
    ]

    return tables | {
        "purchase_order_changes": cdc_events,
        "customer_drop_files": [
            {"file_id": file_id, "file_path": f"customer_drop/{path}"}
            | dict.fromkeys(
                ["modified_at", "arrived_at"], parse_datetime(f"2026-01-{day}")
            )
            for file_id, (path, day, _) in enumerate(SUBMISSIONS)
        ],
        "customer_drop_lines": [
            {"file_id": file_id, "line_id": 100 * file_id + position, "line_text": text}
            for file_id, (_, _, texts) in enumerate(SUBMISSIONS)
            for position, text in enumerate(texts)
        ],
        "landing_files": files,
        "landing_lines": [
            line | {"line_id": line_id} for line, line_id in zip(lines, line_ids)
        ],
        "calling_codes": [{"country": "Oltavia", "calling_code": "214"}],
    }
