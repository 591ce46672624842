-- Spend and size per visit, and their rescaled total.
-- uses: visit_totals
SELECT unnest(household), e1, e2, e3, p1, p2, p3, total_monthly_expenditure FROM visit_totals
