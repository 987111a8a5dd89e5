"""Column names and groups for the customer summary, the base table for every analysis."""

CUSTOMER_ID = "master_id"
CHANNEL = "order_channel"
FIRST_ORDER_DATE = "first_order_date"
LAST_ORDER_DATE = "last_order_date"
ONLINE_ORDERS = "order_num_total_ever_online"
OFFLINE_ORDERS = "order_num_total_ever_offline"
OFFLINE_SPEND = "customer_value_total_ever_offline"
ONLINE_SPEND = "customer_value_total_ever_online"
INTERESTS = "interested_in_categories_12"
# Optional map of a CSV delivery's extra columns, from header name to string value.
EXTRAS = "extras"

ORDER_DATE_COLUMNS = (FIRST_ORDER_DATE, LAST_ORDER_DATE)
AMOUNT_COLUMNS = (ONLINE_ORDERS, OFFLINE_ORDERS, OFFLINE_SPEND, ONLINE_SPEND)
TOTAL_COLUMNS = ("total_order", "total_value")
SUMMARY_COLUMNS = (
    CUSTOMER_ID,
    CHANNEL,
    *ORDER_DATE_COLUMNS,
    *AMOUNT_COLUMNS,
    INTERESTS,
)

# The only channel whose orders count as offline.
STORE_CHANNEL = "store"
# The order log stores amounts in thousandths of a currency unit.
MINOR_UNITS = 1000
