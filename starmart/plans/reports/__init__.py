"""Business reports.

Staging reports include orphan records and invalid quantities; star schema reports count only valid sales. The
difference is intentional, and ``revenue.revenue_bridge`` reconciles the two.
"""
