"""A small synthetic retail dataset that follows the BG/NBD and Gamma-Gamma model assumptions."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np

from tests import odd_rows
from tests.builders import add_parquet_file, customer, order

_START_DATE = datetime(2019, 6, 1)
_SNAPSHOT_END = datetime(2021, 5, 31)
_LOG_END = datetime(2021, 12, 1)


def write_synthetic_tables(output_dir: Path, num_customers: int = 400) -> None:
    rng = np.random.default_rng(7)
    customers, orders = [], []
    for i in range(num_customers):
        master_id = f"c{i}"
        channel = str(rng.choice(["web", "store", "kiosk"], p=[0.6, 0.35, 0.05]))
        history = _generate_purchase_history(rng)
        for ordered_at, amount in history:
            orders.append(
                order(
                    1000 + len(orders),
                    master_id,
                    ordered_at.isoformat(),
                    amount,
                    channel,
                )
            )
        snapshot_orders = [
            (ordered_at.date(), amount)
            for ordered_at, amount in history
            if ordered_at < _SNAPSHOT_END
        ]
        first_date = snapshot_orders[0][0].isoformat()
        last_date = snapshot_orders[-1][0].isoformat()
        channel_mask = np.array([channel != "store", channel == "store"])
        spend = sum(amount for _, amount in snapshot_orders) / 1000
        customers.append(
            customer(
                master_id,
                channel,
                first_date,
                last_date,
                channel_mask * len(snapshot_orders),
                channel_mask * spend,
            )
        )

    # Exclude the "brand-new" outlier, which would leave the purchase model without an optimum.
    edge_case_customers = [
        row for row in odd_rows.CUSTOMERS if row["master_id"] != "brand-new"
    ]
    add_parquet_file(output_dir, "customer_summary", customers + edge_case_customers)
    add_parquet_file(output_dir, "order_log", orders + orders[:50] + odd_rows.ORDERS)


def _generate_purchase_history(rng: np.random.Generator) -> list[tuple[datetime, int]]:
    weekly_rate = rng.gamma(2, 1 / 12)
    dropout_prob = rng.beta(1, 6)
    inverse_spend_scale = rng.gamma(5, 1 / 10)
    ordered_at = _START_DATE + timedelta(days=rng.uniform(0, 700))
    history = []
    while ordered_at < _LOG_END:
        history.append(
            (ordered_at, int(rng.gamma(4, 1 / inverse_spend_scale) * 1000) + 1)
        )
        if rng.random() < dropout_prob:
            break
        ordered_at += timedelta(days=1 + 7 * rng.exponential(1 / weekly_rate))
    return history
