WITH {history_rows}, {title_neighbours}
SELECT h.did, n.neighbour AS rec_item, sum(CAST(h.click_daily_nums AS DOUBLE) * n.sim) AS score,
       count(*) AS support
FROM hist h JOIN nbrs n ON n.vid = h.vid
JOIN media_catalog c ON c.media_id = n.neighbour AND split_part(c.source, ',', 1) = h.source
GROUP BY 1, 2
