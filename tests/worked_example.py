"""Sample trajectory data for four vehicles, with hand-calculated statistics and query results."""

from tests.building import at

CSV = """name,orig,dest,t,link,x,s,v
0,E1,W1,0,E1I6,0.0,100.0,50.0
1,E1,W1,0,E1I6,100.0,-1.0,30.0
2,N1,S1,0,N1I1,0.0,-1.0,30.0
3,N2,S2,0,waiting at origin node,-1.0,-1.0,0.0
0,E1,W1,5,E1I6,250.0,50.0,50.0
1,E1,W1,5,E1I6,300.0,-1.0,40.0
2,N1,S1,5,N1I1,150.0,-1.0,30.0
3,N2,S2,5,N2I2,0.0,-1.0,20.0
2,N1,S1,7,N1I1,210.0,-1.0,30.0
0,E1,W1,10,I6I5,0.0,25.0,50.0
1,E1,W1,10,I6I5,25.0,-1.0,40.0
2,N1,S1,10,N1I1,300.0,-1.0,30.0
3,N2,S2,10,N2I2,100.0,-1.0,20.0
3,N2,S2,3600,N2I2,500.0,-1.0,30.0
"""

STATS = [
    (at(0), "E1I6", 2, 40.0),
    (at(0), "N1I1", 1, 30.0),
    (at(5), "E1I6", 2, 45.0),
    (at(5), "N1I1", 1, 30.0),
    (at(5), "N2I2", 1, 20.0),
    (at(10), "I6I5", 2, 45.0),
    (at(10), "N1I1", 1, 30.0),
    (at(10), "N2I2", 1, 20.0),
]

# Inclusive (start, end) in seconds -> links with the fewest vehicles, top speed and widest span.
EXPECTED_ANSWERS = {
    (0, 10): (
        [("N1I1", 1), ("N2I2", 1)],
        [("E1I6", 45.0), ("I6I5", 45.0)],
        [("E1I6", 300.0), ("N1I1", 300.0)],
    ),
    (0, 0): ([("N1I1", 1)], [("E1I6", 40.0)], [("E1I6", 100.0)]),
    (5, 10): (
        [("N1I1", 1), ("N2I2", 1)],
        [("E1I6", 45.0), ("I6I5", 45.0)],
        [("N1I1", 150.0)],
    ),
    (1, 4): ([], [], []),
    (10, 0): ([], [], []),
}
