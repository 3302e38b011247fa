"""Sixteen synthetic report lines and the hand-computed expected output of the core jobs."""

from milepost.plans.core.speeding import SpeedingRule

INPUT_LINES = [
    "0,1,70,0,1,0,10,52800",
    "5,2,60,0,2,0,10,52900",
    "10,10,90,0,1,0,12,63400",
    "15,3,99,0,1,1,10,53000",
    "20,4,95,0,1,0,13,68700",
    "25,9,80,0,3,0,11,58100",
    "30,1,75,0,4,0,10,55900",
    "35,2,61,0,4,0,10,55600",
    "40,5,50,1,1,0,10,52850",
    "45,6,95,1,4,0,9,47600",
    "59,7,65,1,2,0,11,58200",
    "60,1,62,0,4,0,11,58700",
    "70,5,100,0,1,0,10,56000",
    "3599,8,75,1,4,1,10,53100",
    "3600,8,40,1,4,1,10,53050",
    "3630,1,0,0,0,0,10,52800",
]

# Vehicle 1 is counted twice, and event times 3599 and 3600 fall in different hourly windows.
EXPECTED_EXIT_COUNTS = ["30,0,4,3", "3600,1,4,1", "45,1,4,2"]

# Vehicle 2 averages 60.5, which rounds down to 60 and so does not exceed the limit. Vehicle 3 is
# westbound, and vehicles 4 and 6 are just outside the segment range.
SPEEDING_RULE = SpeedingRule(speed_limit=60, window_s=60, start_seg=10, end_seg=12)
EXPECTED_SPEEDERS = ["0,0,3,[ 1 - 9 - 10 ]", "59,1,1,[ 7 ]", "60,0,2,[ 1 - 5 ]"]

# Vehicle 5 uses two expressways and is assigned to the first, where it wins a tie with vehicle 8.
TARGET_SEGMENT = 10
EXPECTED_SPEEDS = ["1,0,0", "1,0,72", "2,0,60", "3,0,99", "5,1,75", "8,1,40", "8,1,75"]
EXPECTED_MAX_SPEEDS = ["1,0,0", "3,0,99", "5,1,75", "8,1,40"]

# Fails to parse in every job, even though its lane, direction and segment match no job's filter.
MALFORMED_LINE = "x,2,3,0,1,1,99,5"
