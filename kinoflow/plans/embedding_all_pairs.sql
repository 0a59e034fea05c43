WITH {title_neighbours}
SELECT vid AS vid_i, neighbour AS vid_j, sim FROM cos WHERE vid < neighbour
