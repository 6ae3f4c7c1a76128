"""Reports on traffic, conversion, journeys, clients and data quality.

Unless a report states otherwise, ``sessions`` is deduplicated to the latest row per ``session_id``,
null categoricals are filled with ``(none)``, and strings are compared exactly.
"""
