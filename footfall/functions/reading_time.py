"""Reading times: zoneless wall-clock text such as `2023-09-30 17:10:55`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, the other fields one or two digits, '-', one space and ':'
# as separators, nothing before or after.
READING_TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def parse_reading_time(text: Column) -> Column:
    """Parse a reading time to `timestamp_ntz`; NULL unless it has the shape and names a real time.

    The shape test keeps out what the cast would otherwise accept (a `T`
    separator, fractions, zone offsets, surrounding white space). Casting to
    `timestamp_ntz` applies no session time zone, so 02:30 on a
    daylight-saving night stays 02:30.
    """
    return F.when(text.rlike(READING_TIME_SHAPE), text.try_cast("timestamp_ntz"))
