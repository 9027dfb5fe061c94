"""Hand-written flight and airport lines with known results.

All rows are invented for the tests.
"""

from __future__ import annotations

HEADER = ("Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,"
          "FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,"
          "Dest,Distance")

# Records 1-7 are valid; 8 has no departure, 9 no arrival, 10 a decimal in a
# strict field and 11 is short. The last line repeats the header.
FLIGHT_LINES = [
    HEADER,
    "2007,1,1,1,915,900,1215,1200,AA,1,N1,180,180,160,15,15,JFK,LAX,2475",
    "2007,1,2,2,1816,1800,2016,2000,AA,2,N2,120,120,100,16,16,JFK,CLE,425",
    "2007,1,9,2,1840.0,1800,2040.0,2000,AA,3,N3,120,120,100,40,40.9,JFK,CLE,426.7",
    "2007,2,3,6,2,5,302,305,UA,4,N4,180,180,160,-3,-3.9,JFK,LAX,2475",
    "2007,2,4,7,30,2400,330,300,US,5,N5,180,180,160,30,30,JFK,ZZZ,500",
    "2007,2,5,1,1100,1000,1900,1800,UA,6,N6,300,300,280,60,60,LAX,JFK,2475",
    "2007,3,1,4,700,700,830,830,DL,7,NA,NA,NA,NA,NA,0,CLE,JFK,425,extra",
    "2007,3,2,5,NA,900,NA,1200,AA,8,N8,NA,180,NA,NA,NA,JFK,LAX,2475",
    "2007,3,3,6,950,900,NA,1200,AA,9,N9,NA,180,NA,NA,50,JFK,LAX,2475",
    "2007,3,4,7,900,900.0,1200,1200,AA,10,N10,180,180,160,0,0,JFK,LAX,2475",
    "2007,3,5,1,900,900",
    HEADER,
]

AIRPORT_LINES = [
    '1,"Kennedy, New York","New York","United States","JFK","KJFK",40.64,-73.78,13,-5,"A",'
    '"America/New_York"',
    '2,"Los Angeles","Los Angeles","United States","LAX","KLAX",33.94,-118.41,125,-8,"A",'
    '"America/Los_Angeles"',
    '3,"Hopkins","Cleveland","United States","CLE","KCLE",41.41,-81.85,791,-5,"A",'
    '"America/New_York","airport","x"',
    '4,"Unlisted Strip","Nowhere","United States",\\N,"KXXX",35.0,-100.0,900,-6,"A",\\N',
]


def line_rows(lines: list[str], source_file: str = "on_time_2007_01_000.csv"):
    return [(i + 1, source_file, v) for i, v in enumerate(lines)]


def airport_rows(lines: list[str]):
    return [(i + 1, v) for i, v in enumerate(lines)]
