"""Business targets and planned capacity for the fraud detection service."""

# Maximum false positive rate: the percentage of legitimate transactions that are flagged.
FALSE_ALARM_PERCENT = 5
# Maximum false negatives (undetected frauds) per 100 checked transactions.
MISSED_FRAUDS_PER_100 = 2
# Maximum monthly customer losses to fraud, in roubles.
MONTHLY_LOSS_LIMIT = 500_000

# Throughput in transactions per second on a normal day and on the eve of a holiday.
BASELINE_CAPACITY = 75
HOLIDAY_EVE_CAPACITY = 600
