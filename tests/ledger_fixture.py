"""A small hand-made ledger whose answers are worked out by hand.

All rows are made up for the tests.  Values above 64 bits, a UTC year
boundary, an empty recipient, bad fields that only some analyses reject,
duplicate contract listings and addresses shared by two scam reports pin the
per-analysis rules.
"""

from __future__ import annotations

from ledgerscope.sources.tables import TRANSACTION_COLUMNS

# (tag, block_number, from, to, value, gas, gas_price, block_timestamp)
TX_ROWS = [
    ("t1", "1", "0xa", "0xc1", "10000000000000000001", "21000", "10", "1514764799"),
    ("t2", "2", "0xa", "0xc1", "20000000000000000002", "50000", "20", "1514764800"),
    ("t3", "2", "0xb", "0xc2", "5", "20000", "30", "1514764801"),
    ("t4", "3", "0xb", "0xb", "7", "21000", "40", "1514764802"),
    ("t5", "3", "0xa", None, "0", "90000", "50", "1514764803"),
    ("t6", "4", "0xa", "0xd1", "3", "21000", "60", "1517443200"),
    ("t7", "4", "0xb", "0xd1", "4", "21000", "70", "1517443201"),
    ("t8", "4", "0xb", "0xd2", "9", "21000", "80", "1517443202"),
    ("t9", "x", "0xa", "0xc1", "100", "21000", "90", "1517443203"),
    ("t10", "5", "0xc2", "0xc2", "7", "21000", "10", "x"),
    ("t11", "5", "0xa", "0xd1", "1", "21000", "x", "1517443204"),
]

CONTRACTS = ["0xc1", "0xc2", "0xc2", "0xc3"]

# (number, hash, miner, size)
BLOCKS = [("1", "0x01", "0xe1", "500"), ("2", "0x02", "0xe2", "800"), ("3", "0x03", "0xe1", "300"),
          ("4", "0x04", "0xe3", "100"), ("0", "hash", "miner", "size")]

# (report_key, id, name, category, subcategory, addresses, reporter, status)
REPORTS = [
    ("a", 1, "one", "Scam", "s1", ["0xd1"], "r1", "Active"),
    ("b", 2, "two", "Phishing", None, ["0xd1", "0xd2"], "r2", "Offline"),
    ("c", 3, "three, ltd", "Phishing", "s3", ["0xd2"], None, "Offline"),
    ("d", 4, "four", "Fake ICO", None, [], "r4", "Active"),
]


def transactions(spark):
    rows = []
    for tag, bn, frm, to, value, gas, gp, ts in TX_ROWS:
        rec = dict.fromkeys(TRANSACTION_COLUMNS)
        rec.update(hash=tag, block_number=bn, from_address=frm, to_address=to, value=value, gas=gas,
                   gas_price=gp, block_timestamp=ts)
        rows.append(tuple(rec[c] for c in TRANSACTION_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRANSACTION_COLUMNS))


def contracts(spark):
    return spark.createDataFrame([(a,) for a in CONTRACTS], "address string")


def blocks(spark):
    return spark.createDataFrame(BLOCKS, "number string, hash string, miner string, size string")


def reports(spark):
    return spark.createDataFrame(
        [(k, i, n, "u", "ETH", c, s, a, r, st) for k, i, n, c, s, a, r, st in REPORTS],
        "report_key string, id bigint, name string, url string, coin string, category string, "
        "subcategory string, addresses array<string>, reporter string, status string",
    )
