WITH {history_rows}, {device_vectors}
SELECT did, titles, vector FROM dvec
