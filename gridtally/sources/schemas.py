"""Explicit schemas for all inputs. Types are never inferred."""

TRANSACTION_COLUMNS = (
    "trans_id",
    "cust_id",
    "transaction_amount",
    "num_of_items",
    "descr",
)

TRANSACTIONS = ", ".join(f"{name} string" for name in TRANSACTION_COLUMNS)
POINTS = "x float, y float"
READINGS = f"reading_id bigint, {POINTS}, observed_at timestamp"
FILE_LINES = "file_id bigint, line_no bigint, line string"

TABLES = {
    "txn_records": TRANSACTIONS,
    "txn_file_lines": FILE_LINES,
    "txn_feed": f"delivery_id bigint, {TRANSACTIONS}, booked_at timestamp, arrived_at timestamp",
    "xy_points": POINTS,
    "point_file_lines": FILE_LINES,
    "point_feed": f"{READINGS}, arrived_at timestamp",
    "search_boxes": "box_id bigint, x1 int, y1 int, x2 int, y2 int",
    "grid_settings": "grid_id bigint, x_range int, y_range int, cell_size int, numbering string",
}
