WITH {title_neighbours}
SELECT vid, neighbour, sim, rank FROM nbrs
