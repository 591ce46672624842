-- Published rural and urban MPCE.
SELECT sector, benchmark::DOUBLE
           AS benchmark FROM (VALUES (1, 3773), (2, 6459)) t(sector, benchmark)
