"""The 33 standard questions about orders, service, allocation and supply risk.

Periods are based on the planned goods issue date. "Last quarter" and "this quarter" both mean the three months before
the as-of date, and open-ended periods include future-dated lines unless ``until`` is given. Aggregated results are
sorted worst first. Line-level results are returned in full and unsorted, unless ``limit`` requests the top N rows.
"""
