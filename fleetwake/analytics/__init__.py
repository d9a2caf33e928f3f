"""Analytics over the event archive.

By convention, an ``events`` argument has its datetime columns already cast (see ``cast_datetime_columns``),
while a ``raw`` argument still stores them as epoch milliseconds.
"""
