-- The listed households that get no MPCE.
-- uses: listing_outcomes
SELECT * FROM listing_outcomes WHERE outcome <> 'kept'
