"""Small hand-made inputs with known results.

The reports are made up for the tests.  Each vehicle pins down one rule; the
expected rows follow from the rules in the operators' docstrings.
"""

from __future__ import annotations

# time, vid, spd, xway, lane, dir, seg, pos
GOLDEN_REPORTS = [
    (0, 1, 90, 0, 1, 0, 10, 52800),
    (30, 1, 91, 0, 1, 0, 11, 58080),
    (0, 2, 0, 1, 2, 1, 20, 105600),
    (30, 2, 0, 1, 2, 1, 20, 105600),
    (60, 2, 0, 1, 2, 1, 20, 105600),
    (90, 2, 0, 1, 2, 1, 20, 105600),
    (120, 2, 0, 1, 2, 1, 20, 105600),
    (0, 3, 0, 0, 1, 0, 21, 110880),
    (30, 3, 0, 0, 1, 0, 21, 110880),
    (60, 3, 0, 0, 1, 0, 21, 110880),
    (90, 3, 10, 0, 1, 0, 21, 111320),
    (120, 3, 0, 0, 1, 0, 21, 110880),
    (0, 4, 20, 2, 1, 0, 30, 158400),
    (500, 4, 20, 3, 1, 1, 30, 158400),
    (1000, 4, 20, 3, 1, 1, 30, 158400),
    (1500, 4, 20, 3, 1, 1, 30, 158400),
    (0, 5, 70, 0, 1, 0, 51, 269280),
    (30, 5, 60, 0, 1, 0, 52, 274560),
    (60, 5, 61, 0, 1, 0, 53, 279840),
    (90, 5, 62, 0, 1, 0, 54, 285120),
    (120, 5, 63, 0, 1, 0, 55, 290400),
    (150, 5, 65, 0, 1, 0, 56, 295680),
    (180, 5, 70, 0, 1, 0, 57, 300960),
    (0, 6, 40, 1, 1, 1, 56, 295680),
    (31, 6, 40, 1, 1, 1, 55, 290400),
    (62, 6, 40, 1, 1, 1, 54, 285120),
    (93, 6, 40, 1, 1, 1, 53, 279840),
    (124, 6, 40, 2, 1, 0, 52, 274560),
    (0, 7, 80, 0, 1, 0, 52, 274560),
    (30, 7, 80, 0, 1, 0, 53, 279840),
    (62, 7, 80, 0, 1, 0, 54, 285120),
    (92, 7, 80, 0, 1, 0, 55, 290400),
    (122, 7, 80, 0, 1, 0, 56, 295680),
    (0, 8, 80, 0, 1, 0, 52, 274560),
    (30, 8, 80, 0, 1, 0, 53, 279840),
    (60, 8, 80, 0, 1, 0, 55, 290400),
    (90, 8, 80, 0, 1, 0, 56, 295680),
    (120, 8, 80, 0, 1, 0, 56, 299200),
]

EXPECTED_SPEEDFINES = [(30, 1, 0, 11, 0, 91)]
EXPECTED_ACCIDENTS = [
    (0, 90, 2, 1, 20, 1, 105600),
    (30, 120, 2, 1, 20, 1, 105600),
    (0, 1500, 4, 2, 30, 0, 158400),
]
EXPECTED_AVGSPEEDFINES = [(30, 150, 5, 0, 0, 62.2), (0, 124, 6, 2, 0, 40.0)]

REPORT_SCHEMA = "seq BIGINT, time INT, vid INT, spd INT, xway INT, lane INT, dir INT, seg INT, pos INT"


def golden_rows():
    """The golden reports with seq in replay order: by (time, vid)."""
    ordered = sorted(GOLDEN_REPORTS, key=lambda r: (r[0], r[1]))
    return [(i, *r) for i, r in enumerate(ordered)]


# (line, reason or None); made up for the tests.
INGEST_LINES = [
    ("0,1,91,0,1,0,52,100", None),
    ("0,2,91,0,1,0,52,100,extra", None),
    ("+0,003,-5,0,1,0,52,100", None),
    ("0,12,91,0,1,0,52,100,", None),
    ("0,4,91", "too_short"),
    ("", "too_short"),
    ("0,5,91,0,1,0,52,", "not_integer"),
    ("0,6,,0,1,0,52,100", "not_integer"),
    ("0,7, 91,0,1,0,52,100", "not_integer"),
    ("0,8,91.0,0,1,0,52,100", "not_integer"),
    ('"0",9,91,0,1,0,52,100', "not_integer"),
    ("0,10,91,0,x,0,52,100", "not_integer"),
    ("2147483648,11,91,0,1,0,52,100", "out_of_range"),
    ("time,vid,spd,xway,lane,dir,seg,pos", "not_integer"),
    ("0,13,91,0,1,0,52,100\r", "not_integer"),
    ("0,14,91,0,1,0,52,١٠٠", "not_integer"),
    ("-2147483648,15,91,0,1,0,52,100", None),
]

SAMPLE_LINES = [
    "To mend a net, or to buy one,--so the old question goes:--",
    "Whether 'tis wiser to wait on the quay",
    "The boats and lanterns of a grey harbour",
    "Or to row out against a wind of gulls,",
]
