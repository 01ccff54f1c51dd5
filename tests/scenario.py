"""Seventeen synthetic nodes, each covering one aspect of the alert rule, with hand-calculated results.

N01 has two cells in one sector, a duplicate line, and a median over an even number of values
N02 meets both thresholds only after rounding
N03 misses the threshold at -59%, and its traffic increase does not trigger an alert
N04 has low availability, which explains its drop
N05 has a median of 90 when weeks are weighted by cell row count, and 20 when weighted equally
N06 is a partner node
N07 has only excluded cells
N08 has an excluded cell that still counts in the totals, and null traffic
N09 is 2G, with volume in kilobytes
N10 is 3G, with volume in megabytes, and its feed ends a week earlier than the others
N11 is new and has no baseline
N12 is absent from the latest week
N13 has null volume, which sums to 0, and a parenthesized value that is not parsed as negative
N14 has two unknown cell suffixes, which are grouped into one sector
N15 has a baseline of 0
N16 has null availability
N17 has two rows for one week that differ only in number format, so they are not deduplicated
"""

from __future__ import annotations

import csv

from sectorwatch.columns import ANALYSIS_COLUMNS, NUMERIC_COLUMNS, SECTOR_WEEK_KEYS
from tests.support import line

_REPORTS_CSV = """\
tech;area_code;node;cell;band;week_label;availability;volume;traffic
4G;21;N01;N01A;700;W01/2024;100%;60;6
4G;21;N01;N01E;2100;W01/2024;100%;40;4
4G;21;N01;N01A;700;W02/2024;100%;70;7
4G;21;N01;N01E;2100;W02/2024;100%;50;5
4G;21;N01;N01A;700;W04/2024;100%;10;1
4G;21;N01;N01E;2100;W04/2024;98%;12;1,2
4G;21;N01;N01E;2100;W04/2024;98%;12;1,2
4G;21;N02;N02B;700;W01/2024;100%;100;10
4G;21;N02;N02B;700;W04/2024;97,6%;40,4;10
4G;21;N03;N03A;700;W01/2024;100%;100;10
4G;21;N03;N03A;700;W04/2024;100%;41;30
4G;21;N04;N04A;700;W01/2024;100%;100;10
4G;21;N04;N04A;700;W04/2024;97,4%;1;1
4G;21;N05;N05A;700;W01/2024;100%;10;3
4G;21;N05;N05A;700;W02/2024;100%;20;3
4G;21;N05;N05A;700;W03/2024;100%;30;1
4G;21;N05;N05E;2100;W03/2024;100%;30;1
4G;21;N05;N05I;2600;W03/2024;100%;30;1
4G;21;N05;N05A;700;W04/2024;100%;30;3
4G;21;N06_SP;N06A;700;W01/2024;100%;100;10
4G;21;N06_SP;N06A;700;W04/2024;100%;1;10
5G;11;N07;N07A;700;W01/2024;100%;100;
5G;11;N07;N07A;700;W04/2024;100%;1;
5G;11;N08;N08A;700;W01/2024;100%;1.000,5;
5G;11;N08;N08E;3500;W01/2024;100%;199,5;
5G;11;N08;N08A;700;W04/2024;100%;100;
5G;11;N08;N08E;3500;W04/2024;100%;20;
2G;21;N09;N091;900;W01/2024;100%;10.485.760;10
2G;21;N09;N091;900;W04/2024;100%;1.048.576;10
3G;21;N10;N10P;850;W01/2024;100%;102.400;50
3G;21;N10;N10P;850;W03/2024;100%;102.400;5
4G;21;N11;N11A;700;W04/2024;100%;1;1
4G;21;N12;N12A;700;W01/2024;100%;100;10
4G;21;N13;N13D;700;W01/2024;100%;80;8
4G;21;N13;N13D;700;W04/2024;(100%);;8
4G;21;N14;N14O;700;W01/2024;100%;50;5
4G;21;N14;N147;700;W04/2024;100%;5;5
4G;21;N15;N15A;700;W01/2024;100%;0;0
4G;21;N15;N15A;700;W04/2024;100%;5;0
4G;21;N16;N16A;700;W01/2024;100%;100;10
4G;21;N16;N16A;700;W04/2024;;1;1
4G;21;N17;N17W;700;W01/2024;100%;30;3
4G;21;N17;N17W;700;W01/2024;100%;30,0;3
4G;21;N17;N17W;700;W04/2024;100%;20;6
"""

_EXPECTED_WORKLIST_CSV = """\
5G;N081;2024W04;120;0;1;1200;0;1;-0.9;;VOLUME
4G;N011;2024W04;22;2.2;0.99;110;11;1;-0.8;-0.8;VOLUME|TRAFEGO
3G;N103;2024W03;100;5;1;100;50;1;0;-0.9;TRAFEGO
4G;N022;2024W04;40.4;10;0.98;100;10;1;-0.6;0;VOLUME
4G;N051;2024W04;30;3;1;90;3;1;-0.67;0;VOLUME
4G;N134;2024W04;0;8;1;80;8;1;-1;0;VOLUME
4G;N170;2024W04;20;6;1;60;6;1;-0.67;0;VOLUME
4G;N14nan;2024W04;5;5;1;50;5;1;-0.9;0;VOLUME
"""

LINES = [
    line(**row) for row in csv.DictReader(_REPORTS_CSV.splitlines(), delimiter=";")
]
WORKLIST_COLUMNS = (*SECTOR_WEEK_KEYS, *ANALYSIS_COLUMNS)
EXPECTED_WORKLIST = [
    tuple(
        float(text) if text and name in NUMERIC_COLUMNS else text or None
        for name, text in row.items()
    )
    for row in csv.DictReader(
        _EXPECTED_WORKLIST_CSV.splitlines(), WORKLIST_COLUMNS, delimiter=";"
    )
]
EXPECTED_DETAIL_ROW_COUNT = 43
