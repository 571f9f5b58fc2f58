"""A small hand-made set of flight record lines with worked answers.

The lines are made up for the tests. Text between the quotes is the exact line,
trailing spaces included; the list position (1-based) is the write order.
"""

EDGE_LINES = [
    "2008 4 3 4 DL BOS ATL 0600 5.00 10.00 ",      # overwritten by line 8 (same slot)
    "2008 4 3 4 FL BOS ATL 0900 -3.00 4.00 ",
    "2008 4 3 4 DL BOS ATL 1200 8.00 -2.50 ",      # noon is in the morning window; negative half
    "2008 4 3 4 AA BOS ATL 1201 -9.00 -20.00 ",    # best delay, one minute too late for the morning
    "2008 4 5 6 DL ATL LAX 1200 2.50 7.00 ",       # noon is in the afternoon window; half to even
    "2008 4 5 6 FL ATL LAX 1800 1.00 7.00 ",       # ties with line 5
    "2008 4 5 6 AA ATL LAX 2400   ",               # both delays missing
    "2008 4 3 4 AA BOS ATL 0600 1.00 30.00 ",      # same slot as line 1
    "2008 1 30 3 PA~(1) JFK BOS 0700 0.00 2.00 ",  # escaped space; month end
    "2008 2 1 5 AA BOS ATL 1300 4.00  ",           # arrival delay missing
    "2007 4 3 2 dl bos lax 0800 6.00 6.00 ",       # lower case; another year
    "2008 2 1 5 FL BOS ATL 1500 6.00 3.00 ",
    "2008 4 3",                                    # too short
]


def edge_text(spark, lines=EDGE_LINES, file_name="ontime_2008_04_000.txt"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
