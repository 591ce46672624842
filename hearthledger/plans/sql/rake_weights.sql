-- Weights after twenty sweeps over three margins, one margin per step.
-- uses: master
WITH RECURSIVE targets AS (
    SELECT DISTINCT state, panel, sector, second_stage_stratum_no,
           [sum(multiplier) OVER (PARTITION BY state) / 100,
            sum(multiplier) OVER (PARTITION BY panel) / 100,
            sum(multiplier) OVER (PARTITION BY sector, second_stage_stratum_no) / 100] AS goals
    FROM level01_households WHERE multiplier > 0
), raked AS (
    SELECT 0 AS step, household, final_weight, goals,
           [[state], [panel], [sector, second_stage_stratum_no]] AS cells, final_weight AS weight
    FROM master JOIN targets USING (state, panel, sector, second_stage_stratum_no)
    WHERE final_weight > 0
    UNION ALL
    SELECT step + 1, household, final_weight, goals, cells,
           weight * goals[step % 3 + 1] / sum(weight) OVER (PARTITION BY cells[step % 3 + 1])
    FROM raked WHERE step < 60
)
SELECT unnest(household), final_weight, weight AS raked_weight FROM raked WHERE step = 60
