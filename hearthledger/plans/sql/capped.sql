-- The master with MPCE capped.
-- uses: master, sector_caps
SELECT master.* REPLACE (least(master.mpce, cap) AS mpce),
       if(master.mpce > 0, least(master.mpce, cap) / master.mpce, 1) AS winsor_scale_factor
FROM master JOIN sector_caps USING (sector)
