"""Synthetic edge-case rows to add to the input tables. Many are deliberately malformed."""

from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import HEADER, csv_line, customer, order, update

CUSTOMERS = [
    customer("", channel="", interests=""),
    customer(
        " padded ",
        first=" 2020-01-01",
        last="2021-01-01 ",
        interests="[ KADIN ,, KADIN]",
    ),
    customer("it's \\ ${odd}", channel="o'clock \\ ${odd}", interests="]A B[,\tC"),
    customer(
        "ğ-two-bytes",
        first="2020-1-1",
        last="2021-01-01T00:00",
        interests="[ÇOCUK, kadin]",
    ),
    customer("\U0001f45f-four-bytes", last="2021-01-01\n"),
    customer("￮-three-bytes", first="0000-01-01", last="2021-02-29"),
    customer("all-null", None, None, None, (None, None), (None, None), None),
    customer("not-numbers", orders=(nan, 1.0), spend=(inf, -inf)),
    customer("no-orders", orders=(0.0, -0.0), spend=(0.0, 0.0)),
    customer("refunds", orders=(3.0, -1.0), spend=(-5000.0, 1e-9)),
    customer("fraction", orders=(1.5, 1.0), spend=(2.5, 3.5)),
    customer("halves", orders=(1.5, 1.5)),
    customer("reversed", first="2021-03-01", last="2020-03-01"),
    customer("future", first="2021-05-01", last="2099-01-01"),
    customer("ancient", first="1500-03-01", last="1969-12-31"),
    customer("brand-new", first="2021-06-01", last="2021-06-01", orders=(40.0, 20.0)),
    customer(
        "long-text", last="2021-05-30", interests="[" + "KOSU, " * 5000 + "MINICOCUK]"
    ),
    {**customer("bad-time"), "updated_at": "2021-05-31 24:00:00"},
    {
        **customer("skipped-hour"),
        "updated_at": "2021-03-14 02:30:00",
        "service_note": 'a, "b"\nc',
    },
]

FILES = {
    "odd lines + 5%.csv": [
        HEADER,
        csv_line("twice"),
        csv_line("twice", online_orders="2.0"),
        csv_line("disputed"),
        csv_line("bad-once", online_orders="?"),
        csv_line("bad-once"),
        csv_line('""'),
        csv_line('"say ""hi"", go"'),
        csv_line(" spaced "),
        csv_line('stray"quote'),
        csv_line('"open'),
        csv_line('"closed"early'),
        *(
            csv_line("number", online_orders=n)
            for n in ("1e3", "+1", ".5", "5.", " 1", "NaN", "١")
        ),
        *(
            csv_line("day", last=day)
            for day in ("2021-02-29", "2021-1-1", "2021-01-01 ")
        ),
        csv_line("surplus") + ",",
        "gaps,,,,,,,,",
        "",
        " ",
        HEADER,
    ],
    "other.csv": [
        HEADER + ",note,",
        csv_line("disputed", "3") + ',"' + 'x""' * 9000 + '",',
    ],
    "column twice.csv": [HEADER + ",master_id", csv_line("a") + ",a", ""],
    "broken header.csv": ['"' + HEADER, csv_line("b")],
    "empty header.csv": ["", csv_line("c")],
    "header only.csv": [HEADER],
    "types.csv": ['a,"b ""x""",,d', "1,1234567890123456789,,-0", "-2,3,,"],
}

UPDATES = [
    update(1, "upsert", "2021-07-01", customer("comes-and-goes")),
    update(2, "delete", "2021-07-01", {"master_id": "comes-and-goes"}),
    update(3, "delete", "2021-07-01", {"master_id": "refunds"}),
    update(4, "upsert", "2021-07-02", customer("refunds", None, orders=(nan, 2.0))),
    update(4, "upsert", "2021-07-02", customer("refunds", None, orders=(nan, 2.0))),
    update(5, "UPSERT", "2021-07-02", customer("fraction")),
    update(6, None, "2021-07-02", customer("fraction")),
    update(7, "delete", None, {"master_id": "halves"}),
    update(8, "upsert", "2021-07-02", customer(None)),
    update(
        9,
        "upsert",
        "2021-07-02 23:59",
        customer("huge", orders=(9e3, 9e3), spend=(9e9, 9e9)),
    ),
]

ORDERS = [
    order(1, "edges", "2020-01-01 12:00:00", channel=None, categories=["OLD"]),
    order(2, "edges", "2020-01-01 12:00:00", channel="store"),
    order(
        3,
        "edges",
        "2020-03-31 12:00:00",
        channel="STORE",
        received_at="2020-04-01 12:00:00",
    ),
    order(4, "edges", "2020-06-29 12:00:00.000001", received_at="2020-06-30 12:00:01"),
    order(5, "edges", "2021-03-14 02:30:00", received_at="2021-03-15 03:00:00"),
    order(6, "edges", "2021-05-31 00:00:00", categories=["b", None, "B", "", "b", "Ç"]),
    order(6, "edges", "2021-05-31 00:00:00", categories=["b", None, "B", "", "b", "Ç"]),
    order(7, "ancient", "2021-06-01 00:00:00"),
    order(8, "all-null", "2021-07-01 00:00:00", channel=""),
    order(9, "", "1969-12-31 23:59:59"),
    order(10, None, "2021-07-01"),
    order(11, "no-sale", None),
    order(12, "no-sale", "2021-07-01", amount_minor=0),
    order(13, "no-sale", "2021-07-01", amount_minor=-5),
    order(14, "no-sale", "2021-07-01", amount_minor=None),
]

CAMPAIGNS = [
    {
        "campaign_id": -1,
        "target_segments": ["hibernating", "", None],
        "interest_words": [" ", "."],
    },
    {"campaign_id": 0, "target_segments": ["champions"], "interest_words": ["", None]},
]

RULES = [
    {"rule_id": 1, "scheme": "broken", "code_pattern": "(", "segment_label": "never"},
    {"rule_id": 2, "scheme": None, "code_pattern": "1", "segment_label": "never"},
    {"rule_id": 3, "scheme": "", "code_pattern": "", "segment_label": ""},
]


def write_tables_with_edge_cases(source_dir: str, target_dir: Path) -> None:
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in FILES.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    lines.append(
        {"file_name": "no header.csv", "line_no": 2, "line_text": csv_line("d")}
    )
    edge_cases_by_table = {
        "customer_summary": CUSTOMERS,
        "summary_csv_lines": lines,
        "summary_updates": UPDATES,
        "order_log": ORDERS,
        "campaigns": CAMPAIGNS,
        "segment_rules": RULES,
    }
    for name, rows in edge_cases_by_table.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(source_table, table_dir / "usual.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema), table_dir / "odd.parquet"
        )
