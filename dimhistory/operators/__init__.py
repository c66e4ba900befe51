"""DataFrame transformations that work for any key, period and payload.

An entity has at most one snapshot, state or version per period, so windows over them are bounded
by the number of periods. Raw feeds have no such bound and can be heavily skewed. They are
aggregated before windowing, or split up with the helpers in ``skew`` and ``sequences``.
"""
