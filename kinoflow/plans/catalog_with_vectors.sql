SELECT c.media_id, c.title,
       coalesce(e.vid_embedding, CAST(list_transform(range(32), lambda x: 0.0) AS FLOAT[])) AS vector,
       e.vid IS NOT NULL AS has_vector
FROM media_catalog c LEFT JOIN video_embeddings e ON e.vid = c.media_id
