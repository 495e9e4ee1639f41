"""Sales analytics beyond the standard reports.

Sales are only joined to tables that are unique on the join key, so joins neither drop nor
duplicate sales rows.
"""
