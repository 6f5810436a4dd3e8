"""Default parameters shared by the operators.

Every default here can be overridden by a keyword argument of the operator
that uses it.
"""

# Reports measure recency and stock movement as of this instant (no time zone).
AS_OF = "2024-01-01 00:00:00"

# Smallest group of customers that counts as a density cluster.
MIN_CLUSTER_SIZE = 10

# Marketplace order statuses and the status type each one rolls up to.
STATUS_TYPES = {
    "Shipped": "Pending",
    "Shipped - Delivered to Buyer": "Completed",
    "Cancelled": "Cancelled",
    "payment_failed": "Cancelled",
    "Pending - Waiting for Pick Up": "Pending",
    "Shipped - Picked Up": "Completed",
    "Shipped - Returned to Seller": "Cancelled",
    "Pending": "Pending",
    "Shipped - Lost in Transit": "Cancelled",
    "Shipped - Out for Delivery": "Pending",
    "Shipped - Rejected by Buyer": "Cancelled",
    "Shipped - Returning to Seller": "Cancelled",
}

# Segment names for a cluster labelled (recent, frequent, high spend).
CLUSTER_SEGMENT_NAMES = {
    (True, True, True): "VIP / Champions",
    (True, True, False): "Loyal - Low Value",
    (True, False, True): "Potential Big Spender",
    (True, False, False): "New Customers",
    (False, True, True): "At Risk",
    (False, True, False): "Unstable Buyers",
    (False, False, True): "Hibernating Big Spender",
    (False, False, False): "Lost Customers",
}

# Movement classes by whole days since the last sale.
FAST_DAYS = 30
SLOW_DAYS = 90

# Demand-variability classes by coefficient of variation.
X_MAX_CV = 0.5
Y_MAX_CV = 1.0
