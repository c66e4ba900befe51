"""Jobs that apply the shared operators to other keys and time grains: users by day and customers by month."""

from dimhistory.plans.activity.customers import customer_monthly_scd
from dimhistory.plans.activity.users import user_activity_windows, user_daily_snapshots

__all__ = ["customer_monthly_scd", "user_activity_windows", "user_daily_snapshots"]
